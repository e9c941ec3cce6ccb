"""Columns that are computed once, however often later steps read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that the optimizer does not copy into the expressions that read it.

    Spark merges neighbouring projections and then repeats a costly expression
    in each reader, in a lambda even for each element.  It does not merge
    through an ``explode``, here of one element.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))
