"""Streams over the change feed and the lookup log: exactly-once delivery and final window counts.

Windows close by arrival: a row counts if it arrives before its window's end
plus a grace period.  That moment is the rows' event time, ``due``.  Rows come in arrival order,
so a watermark that trails ``due`` by a window and its grace never passes an
arrival, and Spark emits each window once, when no row can count for it any more.

Rows written by several tasks at once lie in files that overlap in time.  ``overlap`` says by how many
minutes a file may reach back behind those before it; the watermark is held back by as much.

Each batch costs some seconds however few rows it has, so a folder of many files should be read
``files_per_batch`` at a time.  So does each part of the state that a batch saves: ``partitions`` says how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdocs.functions.grammar import UNICODE_SPACE
from graphdocs.operators.changes import VALID_OPS, clean_op
from graphdocs.operators.statements import with_strict_parse
from graphdocs.sources.lines import CHANGESET_DDL, LOOKUP_DDL
from graphdocs.streaming.common import append_rows, read_stream


def dedupe_changes(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1,
    partitions: int | None = None,
) -> None:
    """Deliver each change once: redelivered copies dropped, ``op`` trimmed and lower-cased.

    A copy may come at any time, so the state keeps every ``change_id``.
    """
    once = read_stream(spark, source, CHANGESET_DDL, files_per_batch).dropDuplicates(["change_id"])
    append_rows(once.withColumn("op", clean_op(F.col("op"))), sink, checkpoint, available_now, partitions)


def in_windows(stream: DataFrame, asked: str, arrived: str, minutes: int, grace: int, overlap: int) -> DataFrame:
    """Add ``window_start`` and ``due``, with its watermark, and drop rows that arrive too late for their window."""
    size = minutes * 60_000_000
    micros = F.unix_micros(asked)
    start = micros - F.pmod(micros, F.lit(size))
    timed = stream.withColumns({
        "window_start": F.timestamp_micros(start), "due": F.timestamp_micros(start + size + grace * 60_000_000)
    })
    return timed.withWatermark("due", f"{minutes + grace + overlap} minutes").where(F.col(arrived) < F.col("due"))


def count_of(condition: Column) -> Column:
    return F.sum(condition.cast("bigint"))


def changeset_window_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True, overlap: int = 0, files_per_batch: int = 1,
    partitions: int | None = None,
) -> None:
    """Append changes and distinct subjects per publication hour and op, six hours after the hour."""
    rows = in_windows(read_stream(spark, source, CHANGESET_DDL, files_per_batch), "published_at", "received_at", 60, 360, overlap)
    valid = rows.withColumn("op", clean_op(F.col("op"))).where(F.col("op").isin(*VALID_OPS))
    once = with_strict_parse(valid.dropDuplicates(["change_id", "due"]))
    # Streams have no distinct count: group by subject first, then count the groups.
    by_subject = once.groupBy("due", "window_start", "op", "subj").agg(F.count("*").alias("n"))
    counts = by_subject.groupBy("due", "window_start", "op").agg(F.sum("n").alias("changes"), F.count("subj").alias("entities"))
    append_rows(counts.drop("due"), sink, checkpoint, available_now, partitions)


def lookup_traffic_windows(
    spark: SparkSession, source: str, sink: str, checkpoint: str, available_now: bool = True, overlap: int = 0, files_per_batch: int = 1,
    partitions: int | None = None,
) -> None:
    """Append lookups, sessions, anonymous and empty requests per ten minutes of asking, an hour after the window."""
    rows = in_windows(read_stream(spark, source, LOOKUP_DDL, files_per_batch), "asked_at", "logged_at", 10, 60, overlap)
    empty = F.col("query_text").isNull() | F.col("query_text").rlike(r"\A" + UNICODE_SPACE + r"*\z")
    by_session = rows.groupBy("due", "window_start", "session_key").agg(F.count("*").alias("n"), count_of(empty).alias("empty"))
    counts = by_session.groupBy("due", "window_start").agg(
        F.sum("n").alias("lookups"),
        F.count("session_key").alias("sessions"),
        F.sum(F.when(F.col("session_key").isNull(), F.col("n")).otherwise(0)).alias("anonymous"),
        F.sum("empty").alias("empty"),
    )
    append_rows(counts.drop("due"), sink, checkpoint, available_now, partitions)
