"""Readers of dumps as lines, always with an explicit schema (no inference pass over the data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A delivered line as stored in a line table.
LINE_TABLE_DDL = "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING, loaded_at TIMESTAMP"
ONTOLOGY_TABLE_DDL = "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING"
CHANGESET_DDL = (
    "change_id BIGINT, seq BIGINT, line_no INT, op STRING, value STRING, "
    "published_at TIMESTAMP, received_at TIMESTAMP"
)
LOOKUP_DDL = (
    "lookup_id BIGINT, asked_at TIMESTAMP, logged_at TIMESTAMP, session_key STRING, "
    "query_text STRING, lang STRING, max_hits INT, clicked_uri STRING"
)


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw dump files (a file, a folder or a glob; compressed files too) as ``value, file_name``.

    Read with the one-string-column line schema; each line loses only its
    terminator (LF, CRLF or CR).
    """
    lines = spark.read.schema("value STRING").text(paths)
    return lines.select("value", F.col("_metadata.file_path").alias("file_name"))


def read_line_table(spark: SparkSession, path: str | list[str], ddl: str = LINE_TABLE_DDL) -> DataFrame:
    """A Parquet table of delivered lines, read with its fixed schema."""
    return spark.read.schema(ddl).parquet(*([path] if isinstance(path, str) else path))


def read_lines(spark: SparkSession, path: str | list[str] | None, fmt: str = "parquet") -> DataFrame | None:
    """Lines of a dump stored as a line table (``parquet``) or as raw text files (``text``).

    ``None`` or an empty path means no input, which the document build reads
    as "no redirect feed".
    """
    if not path:
        return None
    if fmt == "parquet":
        return read_line_table(spark, path)
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown line format {fmt!r}; use 'parquet' or 'text'")
