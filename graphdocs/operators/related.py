"""The most similar entities by shared categories, exact and without comparing all pairs.

Entities with the same categories are handled as one set.  Two sets can only be similar if
they share a category, so sets meet under their categories.  Where more than ``crowd`` sets
have one category, most of its pairs share nothing else.  Of such pairs
only those with the smallest sets can be among the best, so a crowd needs a short
list of these.  Pairs that share more meet again under two common categories, three, and so on, as
long as crowds remain and a set could still find something better than it already has.

Sets bring their categories, as numbers, to where they meet, so pairs are scored there and only
numbers are shuffled.  A set of more than ``wide`` categories would bring its long list to each of them.  What it
shares with others is counted instead, category by category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphdocs.operators.reports import popularity
from graphdocs.plans.tables import broadcast_if_small, stored

# Rows of up to a few hundred bytes.
BROADCAST_ROWS = 100_000


def category_sets(documents: DataFrame, most: int) -> DataFrame:
    """``id, categories, first``: each distinct set of categories with its ``most`` + 1 most popular entities.

    Entities are ordered by the pair of inverted popularity and uri, and the ids of sets as their first entities.
    """
    alike = Window.partitionBy("categories").orderBy("entity")
    best = documents.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= most + 1)
    sets = best.groupBy("categories").agg(F.sort_array(F.collect_list("entity")).alias("first"))
    return sets.orderBy(F.col("first")[0]).select(F.monotonically_increasing_id().alias("id"), "categories", "first")


def numbered_categories(sets: DataFrame) -> DataFrame:
    """``id, n, number``: the categories of each set as numbers, and how many it has."""
    each = sets.select("id", F.size("categories").alias("n"), F.explode("categories").alias("category"))
    names = each.select("category").distinct().select("category", F.monotonically_increasing_id().alias("number"))
    return stored(each.join(stored(names, "category-numbers"), "category").select("id", "n", "number"), "numbered-categories")


def crowds(rows: DataFrame, crowd: int) -> DataFrame:
    """``key``: what more than ``crowd`` sets share, if any of these still seeks partners."""
    held = rows.groupBy("key").agg(F.count("*").alias("held"), F.max("slack").alias("slack"))
    return broadcast_if_small(stored(held.where((F.col("held") > crowd) & (F.col("slack") >= 0)).select("key"), "crowds"), BROADCAST_ROWS)


def met(rows: DataFrame, crowded: DataFrame, crowd: int, most: int) -> DataFrame:
    """``x, y``: sets ``x`` that seek partners, with all others under the same key, in crowds with the smallest ones."""
    one = F.struct("n", "id", "numbers")
    seeks = rows.where("slack >= 0").select("key", one.alias("x"))
    few = rows.groupBy("key").agg(F.count("*").alias("held")).where(F.col("held").between(2, crowd)).select("key")
    near = seeks.join(few, "key").join(rows.select("key", one.alias("y")), "key")
    smallest = Window.partitionBy("key").orderBy("n", "id")
    short = rows.join(crowded, "key").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= most + 1)
    far = seeks.join(broadcast_if_small(stored(short.select("key", one.alias("y")), "smallest-sets"), BROADCAST_ROWS), "key")
    return near.select("x", "y").unionByName(far.select("x", "y")).where("x.id <> y.id")


def score(shared: Column, x: str, y: str) -> Column:
    """Shared categories divided by those that at least one of both has."""
    return (shared / (F.col(f"{x}.n") + F.col(f"{y}.n") - shared)).alias("score")


def counted(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """``x, y, score`` of pairs in either direction, by looking up each category of the smaller set in the larger one."""
    x, y = (F.struct(f"{side}.n", f"{side}.id") for side in "xy")
    once = pairs.select(F.least(x, y).alias("small"), F.greatest(x, y).alias("large")).distinct()
    of_small, of_large = (held.select(F.struct("n", "id").alias(side), "number") for side in ("small", "large"))
    shared = once.join(of_small, "small").join(of_large, ["large", "number"]).groupBy("small", "large").agg(F.count("*").alias("shared"))
    found = shared.select(F.col("small.id").alias("x"), F.col("large.id").alias("y"), score(F.col("shared"), "small", "large"))
    return found.unionByName(found.select(F.col("y").alias("x"), F.col("x").alias("y"), "score"))


def nearest(pairs: DataFrame, most: int) -> DataFrame:
    """The ``most`` + 1 best partners ``y`` of each ``x``."""
    ordered = Window.partitionBy("x").orderBy(F.col("score").desc(), "y")
    return pairs.withColumn("place", F.row_number().over(ordered)).where(F.col("place") <= most + 1).drop("place")


def scored(pairs: DataFrame, held: DataFrame, most: int, wide: int) -> DataFrame:
    """``x, y, score``: the best of the given partners of each set."""
    shared = F.size(F.array_intersect("x.numbers", "y.numbers"))
    narrow = pairs.where((F.col("x.n") <= wide) & (F.col("y.n") <= wide))
    compared = narrow.select(F.col("x.id").alias("x"), F.col("y.id").alias("y"), score(shared, "x", "y")).repartition("x").distinct()
    long = pairs.where(F.col("x.n") > wide).unionByName(pairs.where((F.col("x.n") <= wide) & (F.col("y.n") > wide)))
    return stored(nearest(compared, most).unionByName(nearest(counted(long, held), most)), "scored-sets")


def grown(rows: DataFrame) -> DataFrame:
    """Each key with one more common category of the set, in their order; those passed over use up slack."""
    more = rows.select("key", "id", "n", "numbers", "slack", "rest", F.posexplode("rest").alias("passed", "number"))
    return more.select(
        F.concat("key", F.array("number")).alias("key"), "id", "n", "numbers",
        (F.col("slack") - F.col("passed")).alias("slack"), F.slice("rest", F.col("passed") + 2, F.size("rest")).alias("rest"),
    )


def similar_sets(sets: DataFrame, most: int, crowd: int, wide: int) -> DataFrame:
    """``x, y, score``: for each set all others that can hold one of its ``most`` most similar entities."""
    held = numbered_categories(sets)
    lists = held.where(F.col("n") <= wide).groupBy("id").agg(F.collect_list("number").alias("numbers"))
    single = stored(held.join(lists, "id", "left").withColumns({"key": F.array("number"), "slack": F.lit(0)}), "single-categories")
    crowded = crowds(single, crowd)
    found = scored(met(single, crowded, crowd, most), held, most, wide)

    # A partner as good as the last of the best so far shares at least that part of a set's categories.  Those
    # that are not common have brought all their partners already, so only the common ones count.
    ranked = found.groupBy("x").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    least = ranked.select(F.col("x").alias("id"), F.coalesce(F.get("scores", F.lit(most - 1)), F.lit(0.0)).alias("least"))
    common = single.join(crowded, "key").groupBy("id", "n", "numbers").agg(F.sort_array(F.collect_list("number")).alias("rest"))
    needed = F.ceil(F.coalesce("least", F.lit(0.0)) * F.col("n") - 1e-9)
    start = common.join(least, "id", "left").select(
        F.array().cast("array<bigint>").alias("key"), "id", "n", "numbers", (F.size("rest") - needed).cast("int").alias("slack"), "rest"
    )
    rows = stored(grown(start), "common-categories")
    while not rows.isEmpty():
        rows = stored(grown(rows), "common-categories")
        crowded = crowds(rows, crowd)
        found = found.unionByName(scored(met(rows, crowded, crowd, most), held, most, wide))
        rows = rows.join(crowded, "key")
    return nearest(found.distinct(), most)


def related_entities(documents: DataFrame, most: int = 10, crowd: int = 200, wide: int = 64) -> DataFrame:
    """``uri, rank, related_uri, score``: for each entity the ``most`` others whose categories are most alike.

    ``score`` is the number of shared categories divided by the number that at least one of both
    has.  Equal scores are ordered by popularity, then uri.  Entities without categories have no rows.
    """
    entity = F.struct(F.bitwise_not(popularity(F.col("ref_count"))).alias("unpopularity"), "uri")
    categories = F.array_sort(F.array_distinct(F.array_compact("category")))
    given = stored(documents.select("uri", categories.alias("categories"), entity.alias("entity")).where(F.size("categories") > 0), "categories")
    sets = stored(category_sets(given, most), "category-sets")
    itself = sets.select(F.col("id").alias("x"), F.col("id").alias("y"), F.lit(1.0).alias("score"))
    pairs = similar_sets(sets, most, crowd, wide).unionByName(itself)
    others = pairs.join(sets.select(F.col("id").alias("y"), F.explode("first").alias("entity")), "y")
    ordered = Window.partitionBy("x").orderBy(F.col("score").desc(), "entity")
    best = others.withColumn("place", F.row_number().over(ordered)).where(F.col("place") <= most + 1)
    lists = best.groupBy(F.col("x").alias("id")).agg(F.sort_array(F.collect_list(F.struct("place", "entity.uri", "score"))).alias("best"))
    joined = given.join(sets.select("id", "categories").join(lists, "id"), "categories")
    left = F.slice(F.filter("best", lambda b: b["uri"] != F.col("uri")), 1, most)
    rows = joined.select("uri", F.posexplode(left).alias("at", "other"))
    return rows.select("uri", (F.col("at") + 1).alias("rank"), F.col("other.uri").alias("related_uri"), "other.score")
