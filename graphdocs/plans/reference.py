"""Reference SQL of the jobs whose result plain SQL can state, kept in ``sql/`` beside the jobs.

Each file is a DuckDB query over the project tables registered as views
under their names (``dump_lines``, ``redirect_lines``, ``changesets``, ...).
The tests run it next to the Spark job and compare the two results.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

# Job name -> the SQL file that states its result.
JOB_SQL = {
    "load_dump_lines": "delivered_lines",
    "drop_comments": "non_comment_lines",
    "dedupe_statements": "distinct_lines",
    "parse_triples": "strict_triples",
    "quarantine_bad_lines": "rejected_lines",
    "line_reject_report": "line_counts_per_file",
    "predicate_coverage": "predicate_counts",
    "local_names": "subject_local_names",
    "inlink_counts": "page_inlinks",
    "redirect_feed": "feed_statements",
    "redirect_subjects": "feed_aliases",
    "late_changeset_report": "changeset_lateness",
    "map_predicates": "predicate_fields",
    "drop_unmapped": "vocabulary_triples",
    "exclude_redirected": "non_alias_triples",
    "category_sizes": "category_members",
    "template_usage": "template_documents",
}


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
