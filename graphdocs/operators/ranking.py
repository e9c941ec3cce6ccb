"""Ranking without funnelling all rows through one task.

A window with an ``ORDER BY`` and no ``PARTITION BY`` sorts every row in a
single task.  :func:`global_rank` instead range-partitions the rows on the
sort keys, numbers each partition's rows in place with
``monotonically_increasing_id`` and adds the row count of all earlier
partitions, which a small job computes (one number per partition, so the
offset table is bounded by the partition count and safe to broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank column following ``order``; ``order`` must break all ties."""
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS))
    )
    # A reliable checkpoint freezes the partition layout, so the per-partition
    # counts and the numbered rows always describe the same partitions.
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    ranked = numbered.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_row") + 1).cast("bigint")
    )
    return ranked.drop("_pid", "_row", "_off")
