"""graphdocs: turn knowledge-graph triple dumps into search-ready entity documents on Spark.

Every step is a ``DataFrame -> DataFrame`` transform built from Spark's native
functions, so Catalyst can push filters below the deduplication, prune columns
and keep whole-stage code generation intact.  Only sources, sinks and the few
operators whose output depends on the data (feed validation, the observed
field set, iterative graph jobs) run Spark actions.
"""

__version__ = "0.1.0"
