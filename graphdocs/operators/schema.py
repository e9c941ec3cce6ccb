"""The schema that the data really has: which predicates subjects carry together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdocs.plans.tables import stored


def characteristic_sets(triples: DataFrame) -> DataFrame:
    """Subjects grouped by the exact set of their predicates: ``predicates, subjects, statements, covered_subjects``.

    ``triples`` are distinct.  ``statements`` has the number of triples for each predicate of the set.
    ``covered_subjects`` counts the subjects that have at least these predicates; a set is
    only compared with those that hold its rarest predicate.
    """
    counts = triples.groupBy("subj", "pred").agg(F.count("*").alias("n"))
    subjects = counts.groupBy("subj").agg(F.sort_array(F.collect_list(F.struct("pred", "n"))).alias("held"))
    places = subjects.select(F.col("held.pred").alias("predicates"), F.posexplode("held.n").alias("at", "n"))
    summed = places.groupBy("predicates", "at").agg(F.sum("n").alias("n"), F.count("*").alias("subjects"))
    sets = summed.groupBy("predicates").agg(
        F.max("subjects").alias("subjects"), F.sort_array(F.collect_list(F.struct("at", "n")))["n"].alias("statements")
    )
    sets = stored(sets, "predicate-sets")

    holders = sets.select(F.explode("predicates").alias("pred"), F.col("predicates").alias("theirs"), "subjects")
    spread = holders.groupBy("pred").agg(F.count("*").alias("sets"))
    rarest = holders.join(spread, "pred").groupBy(F.col("theirs").alias("predicates")).agg(F.min_by("pred", F.struct("sets", "pred")).alias("pred"))
    larger = rarest.join(holders, "pred").where(F.size(F.array_except("predicates", "theirs")) == 0)
    covered = larger.groupBy("predicates").agg(F.sum("subjects").alias("covered_subjects"))
    return sets.join(covered, "predicates").select("predicates", "subjects", "statements", "covered_subjects")
