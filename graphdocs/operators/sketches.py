"""Estimates and distributions: distinct subjects, frequent queries, description lengths, shard sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphdocs.functions.text import lookup_norm
from graphdocs.operators.statements import with_strict_parse


TRACKED_QUERIES = 100_000


def approx_distinct_subjects(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per source file: a HyperLogLog++ estimate of distinct subjects and the exact parsed-row count."""
    parsed = with_strict_parse(lines.select("file_name", "value")).where("parsed")
    return parsed.groupBy("file_name").agg(
        F.approx_count_distinct("subj", relative_error).alias("subjects_estimate"),
        F.count(F.lit(1)).alias("statements"),
    )


def top_queries(lookups: DataFrame, share: float = 0.00075) -> DataFrame:
    """Normalised queries asked by at least ``share`` of all lookups with a non-empty norm, with their estimated count.

    One pass keeps a mergeable summary of the most frequent queries in each
    task.  It tracks enough of them to be off by less than 0.01% of all
    lookups, so the default share, halfway between 0.05% and 0.1%, returns
    every query above 0.1% and none below 0.05%.
    """
    norms = lookups.select(lookup_norm(F.col("query_text")).alias("query_norm")).where("query_norm <> ''")
    summary = norms.agg(F.expr(f"approx_top_k(query_norm, {int(1 / share) + 1}, {TRACKED_QUERIES})").alias("top"), F.count("*").alias("total"))
    found = summary.select("total", F.explode("top").alias("query"))
    return found.where(F.col("query.count") >= share * F.col("total")).select(
        F.col("query.item").alias("query_norm"), F.col("query.count").alias("lookups_estimate")
    )


def description_length_quantiles(documents: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99, 0.999 of total description length (code points), exact maximum."""
    length = F.coalesce(
        F.aggregate("description", F.lit(0).cast("bigint"), lambda acc, d: acc + F.length(d)), F.lit(0).cast("bigint")
    )
    qs = [0.5, 0.9, 0.99, 0.999]
    stats = documents.select(length.alias("n")).agg(
        F.percentile_approx("n", qs, accuracy).alias("p"), F.max("n").alias("m")
    )
    rows = [F.struct(F.lit(q).alias("q"), F.col("p")[i].cast("bigint").alias("length_estimate")) for i, q in enumerate(qs)]
    rows.append(F.struct(F.lit(1.0).alias("q"), F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("length_estimate")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``uri, bytes, shard``: documents split into ``shards`` shards of about equal JSON size.

    A document larger than an equal share (the hub) gets a shard of its own,
    the last ones.  The others are laid out in a fixed hashed order and cut
    where their running byte total crosses an equal part for each shard left.  The running total is built
    from per-partition sums, one number per partition, never in one task.
    """
    sized = documents.select(
        "uri", F.length(F.encode(F.to_json(F.struct(*documents.columns)), "UTF-8")).cast("bigint").alias("bytes")
    ).checkpoint()
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    large = max(total / max(shards, 1), 1.0)  # fewer documents than shards can be larger
    big, small = sized.where(F.col("bytes") > large), sized.where(F.col("bytes") <= large)
    alone, rest = big.count(), small.agg(F.sum("bytes")).first()[0] or 0
    shards = max(shards - alone, 1)
    share = max(rest / shards, 1.0)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        small.withColumn("_h", F.xxhash64("uri"))
        .repartitionByRange(parts, "_h", "uri")
        .sortWithinPartitions("_h", "uri")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_run", F.sum("bytes").over(Window.partitionBy("_pid").orderBy("_h", "uri")))
        .checkpoint()
    )
    sums = ordered.groupBy("_pid").agg(F.sum("bytes").alias("_s"))
    offsets = sums.select("_pid", F.coalesce(F.sum("_s").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    placed = ordered.join(F.broadcast(offsets), "_pid").select(
        "uri", "bytes", F.least(F.floor((F.col("_off") + F.col("_run") - F.col("bytes")) / F.lit(share)), F.lit(shards - 1)).cast("int").alias("shard")
    )
    solo = big.select(
        "uri", "bytes", (F.lit(shards) + F.row_number().over(Window.orderBy(F.col("bytes").desc(), "uri")) - 1).cast("int").alias("shard")
    )
    return placed.unionByName(solo)
