"""Named project tables in one folder, and the shared folder jobs write their outputs to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdocs.sources.lines import (
    CHANGESET_DDL,
    LINE_TABLE_DDL,
    LOOKUP_DDL,
    ONTOLOGY_TABLE_DDL,
    read_line_table,
)


class Tables:
    """The input tables of a document build, stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, ddl: str) -> DataFrame:
        return read_line_table(self.spark, self.path(name), ddl)

    def dump(self) -> DataFrame:
        """Delivered lines of the main dump."""
        return self.read("dump_lines", LINE_TABLE_DDL)

    def feed(self) -> DataFrame:
        """Delivered lines of the redirect feed."""
        return self.read("redirect_lines", LINE_TABLE_DDL)

    def ontology(self) -> DataFrame:
        """Lines of the class hierarchy."""
        return self.read("ontology_lines", ONTOLOGY_TABLE_DDL)

    def changesets(self) -> DataFrame:
        """The live change feed."""
        return self.read("changesets", CHANGESET_DDL)

    def lookups(self) -> DataFrame:
        """The entity lookup log."""
        return self.read("lookups", LOOKUP_DDL)


def shared_root(spark: SparkSession) -> str:
    """The session's own folder within the cluster's shared one for checkpoints and written tables, with its scheme.

    On a cluster every executor must see what is written, so the shared folder has to
    be set with ``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``.
    Only a session that runs in a single process gets a temporary one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and context.master.partition("[")[0] == "local":
            folder = tempfile.mkdtemp(prefix="graphdocs-")
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/graphdocs/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once as Parquet in the shared folder: later steps neither repeat the work nor lose it."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """A written table, with a broadcast hint if it has at most ``rows`` rows; beyond that Spark joins by shuffle."""
    return F.broadcast(df) if df.count() <= rows else df
