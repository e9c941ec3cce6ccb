"""Learned jobs over the documents: class prediction, near-duplicate descriptions, lookup re-ranking.

Features are native expressions.  The type model is a table of telling words,
the ranker a logistic regression fitted by distributed aggregation.  Near
duplicates are found by MinHash banding, an equi-join on band keys.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphdocs.functions.grammar import UNICODE_SPACE
from graphdocs.plans.tables import stored
from graphdocs.vocabulary import OWL_THING

HOLD_OUT = 5  # one fifth of the rows, by hash, is held out


def _tokens(documents: DataFrame) -> F.Column:
    """Words of keywords and descriptions, and whole categories and templates, each marked with where it stands."""

    def words(field: str) -> F.Column:
        return F.filter(F.split(F.lower(F.concat_ws(" ", field)), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def marked(values: F.Column, mark: str) -> F.Column:
        return F.transform(values, lambda v: F.concat(F.lit(f"{mark}:"), v))

    keywords, description = words("surface_form_keyword"), words("description")
    return F.concat(marked(keywords, "k"), marked(F.col("category"), "c"), marked(F.col("template"), "t"), marked(description, "d"))


def type_prediction(documents: DataFrame, deviations: float = 3.0, caution: float = 20.0) -> DataFrame:
    """``uri, predicted_type, confidence`` for untyped documents and the held-out fifth.

    The label is the smallest type other than owl:Thing; documents whose uri
    hashes to one fifth are held out of training.  Each class starts from its
    share of the labels, and words that training documents of a class hold
    more often than chance explains, by ``deviations`` standard deviations, raise it.  ``caution``
    is how many documents a word has to outweigh.  The model is a table of
    such words, joined to the documents' own; confidence is the share of the
    winning class among all.
    """
    label = F.array_min(F.filter("type", lambda t: t != OWL_THING))
    held = F.pmod(F.xxhash64("uri"), F.lit(HOLD_OUT)) == 0
    rows = stored(
        documents.select("uri", label.alias("label"), held.alias("held"), F.size("type").alias("n_types"), F.array_distinct(_tokens(documents)).alias("tokens")),
        "type-tokens",
    )
    train = rows.where("label IS NOT NULL AND NOT held")
    counts = train.groupBy("label").agg(F.count("*").alias("n"))
    most = counts.orderBy(F.desc("n"), F.desc("label")).first()
    if most is None:
        return rows.limit(0).select("uri", F.col("label").alias("predicted_type"), F.lit(0.0).alias("confidence"))
    total = train.count()
    shares = counts.select("label", (F.col("n") / total).alias("share"))
    pairs = train.select("label", F.explode("tokens").alias("token")).groupBy("token", "label").agg(F.count("*").alias("n"))
    everywhere = pairs.groupBy("token").agg(F.sum("n").alias("all"))
    expected = F.col("all") * F.col("share")
    known = stored(pairs.join(shares, "label").join(everywhere, "token"), "type-words")
    telling = known.where(F.col("n") - expected >= deviations * F.sqrt(expected + 1)).select("token").distinct()
    raised = known.join(telling, "token", "left_semi").select(
        "token", "label", "share", F.log1p(F.col("n") / (caution * F.col("share"))).alias("raise")
    )
    wanted = rows.where("n_types = 0 OR held")
    votes = wanted.select("uri", F.explode("tokens").alias("token")).join(raised, "token").groupBy("uri", "label", "share").agg(F.sum("raise").alias("raise"))
    weight = F.col("share") * F.exp(F.least("raise", F.lit(600.0)))
    best = votes.groupBy("uri").agg(
        F.max(F.struct(weight.alias("weight"), "label")).alias("best"),
        (1 - F.sum("share") + F.sum(weight)).alias("sum"),
        F.bool_or(F.col("label") == most.label).alias("has_most"),
    )
    usual = F.struct(F.lit(most.n / total).alias("weight"), F.lit(most.label).alias("label"))
    winner = F.when(F.col("best").isNull() | (~F.col("has_most") & (F.col("best.weight") < usual.weight)), usual).otherwise(F.col("best"))
    judged = wanted.select("uri").join(best, "uri", "left").select("uri", winner.alias("winner"), F.coalesce("sum", F.lit(1.0)).alias("sum"))
    return judged.select("uri", F.col("winner.label").alias("predicted_type"), F.least(F.col("winner.weight") / F.col("sum"), F.lit(1.0)).alias("confidence"))


def shingle_sets(documents: DataFrame, width: int = 5) -> DataFrame:
    """``uri, shingles``: distinct runs of ``width`` lower-cased words of each description text, over all
    of a document's texts; documents without such a run are left out."""

    def of_text(text: F.Column) -> F.Column:
        # The j-th word of every run comes from one slice of the word list, so a
        # text of n words costs O(width * n), not a slice per position.
        words = F.filter(F.split(F.lower(text), UNICODE_SPACE + "+"), lambda w: w != "")
        runs = F.greatest(F.size(words) - width + 1, F.lit(0))
        zipped = F.arrays_zip(*[F.slice(words, j + 1, runs) for j in range(width)])
        return F.transform(zipped, lambda s: F.concat_ws(" ", *[s[str(j)] for j in range(width)]))

    runs = F.array_distinct(F.flatten(F.transform("description", lambda d: F.filter(of_text(d), lambda x: x.isNotNull()))))
    sets = documents.where(F.size("description") > 0).select("uri", runs.alias("shingles"))
    return sets.where(F.size("shingles") > 0)


def near_duplicates(documents: DataFrame, threshold: float = 0.7, bands: int = 12, rows: int = 4) -> DataFrame:
    """``uri_a, uri_b, similarity``: pairs whose shingle sets have Jaccard similarity of at least ``threshold``.

    MinHash with ``bands * rows`` hash functions (seeded xxhash64); two
    documents become candidates when all ``rows`` minima of some band agree,
    found by an equi-join on (band, key).  A pair of similarity s is a
    candidate with probability 1 - (1 - s^rows)^bands (above 0.99 at 0.8 with
    the defaults); candidates are then scored exactly.

    Documents with identical shingle sets (copied boilerplate) are collapsed
    to one set first, keyed by a SHA-256 of the sorted set and combined
    map-side, so a text shared by a third of all documents is hashed, banded
    and scored once, not once per document.  Only the final expansion to
    document pairs grows with such a group, and those rows are the result.
    """
    members = shingle_sets(documents).select(
        "uri", F.array_sort("shingles").alias("shingles")
    ).withColumn("sid", F.sha2(F.to_json("shingles"), 256)).checkpoint()
    # Each shingle's text is hashed once; the hash functions then take that number.
    sets = members.groupBy("sid").agg(F.first("shingles").alias("shingles"))
    sets = sets.withColumn("hashes", F.transform("shingles", lambda s: F.xxhash64(s))).checkpoint()
    k = bands * rows

    def seeded(seed: int):
        # One-parameter lambda: a second parameter would receive the element index.
        return lambda s: F.xxhash64(F.lit(seed), s)

    mins = [F.array_min(F.transform("hashes", seeded(i))) for i in range(k)]
    sig = sets.select("sid", F.array(*mins).alias("sig"))
    keyed = sig.select(
        "sid",
        F.explode(F.array(*[
            F.struct(F.lit(b).alias("band"), F.xxhash64(F.lit(b), F.slice("sig", b * rows + 1, rows)).alias("key"))
            for b in range(bands)
        ])).alias("bk"),
    ).select("sid", "bk.band", "bk.key")
    set_pairs = (
        keyed.alias("x").join(keyed.alias("y"), ["band", "key"])
        .where(F.col("x.sid") < F.col("y.sid"))
        .select(F.col("x.sid").alias("sid_a"), F.col("y.sid").alias("sid_b"))
        .distinct()
    )
    a = sets.select(F.col("sid").alias("sid_a"), F.col("shingles").alias("sa"))
    b = sets.select(F.col("sid").alias("sid_b"), F.col("shingles").alias("sb"))
    scored = set_pairs.join(a, "sid_a").join(b, "sid_b").select(
        "sid_a", "sid_b",
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"),
    ).where(F.col("similarity") >= threshold)
    ids = members.select("uri", "sid")
    across = (
        scored.join(ids.select(F.col("sid").alias("sid_a"), F.col("uri").alias("u1")), "sid_a")
        .join(ids.select(F.col("sid").alias("sid_b"), F.col("uri").alias("u2")), "sid_b")
        .select(F.least("u1", "u2").alias("uri_a"), F.greatest("u1", "u2").alias("uri_b"), "similarity")
    )
    within = (
        ids.alias("x").join(ids.alias("y"), "sid")
        .where(F.col("x.uri") < F.col("y.uri"))
        .select(F.col("x.uri").alias("uri_a"), F.col("y.uri").alias("uri_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within)


def rerank_lookups(candidates: DataFrame, lookups: DataFrame) -> DataFrame:
    """``lookup_id, uri, rank, score`` for every candidate, learned from past clicks.

    ``candidates`` holds ``lookup_id, uri, distance, popularity`` and the
    baseline ``rank``.  Features: edit distance, log popularity, the uri's
    clicks among training lookups (leaving the row's own lookup out) and the
    baseline rank.  Lookups whose id is a multiple of five are held out.  A
    logistic regression scores candidates.  Ties keep the baseline order, so
    ranks are unique.
    """
    held = F.pmod(F.col("lookup_id"), F.lit(HOLD_OUT)) == 0
    labelled = candidates.join(lookups.select("lookup_id", "clicked_uri"), "lookup_id").withColumn("held", held)
    labelled = labelled.withColumn("label", F.coalesce((F.col("uri") == F.col("clicked_uri")).cast("double"), F.lit(0.0)))
    clicks = (
        lookups.where(~held & F.col("clicked_uri").isNotNull())
        .groupBy(F.col("clicked_uri").alias("uri")).agg(F.count(F.lit(1)).alias("clicks"))
    )
    rows = labelled.join(clicks, "uri", "left").withColumn(
        "prior", F.coalesce("clicks", F.lit(0)) - F.when(~F.col("held"), F.col("label")).otherwise(F.lit(0.0))
    ).select(
        "lookup_id", "uri", "rank", "label", "held", "clicked_uri",
        F.col("distance").cast("double").alias("f_distance"),
        F.log1p(F.greatest(F.col("popularity"), F.lit(0)).cast("double")).alias("f_pop"),
        F.log1p(F.col("prior")).alias("f_prior"),
        F.log1p(F.col("rank").cast("double")).alias("f_rank"),
    ).checkpoint()
    assembled = VectorAssembler(inputCols=["f_distance", "f_pop", "f_prior", "f_rank"], outputCol="features").transform(rows)
    train = assembled.where(~F.col("held") & F.col("clicked_uri").isNotNull())
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(train)
    scored = model.transform(assembled).withColumn("score", vector_to_array("probability")[1])
    w = Window.partitionBy("lookup_id").orderBy(F.col("score").desc(), F.col("rank").asc())
    learned = scored.withColumn("new_rank", F.row_number().over(w))
    return learned.select("lookup_id", "uri", F.col("new_rank").cast("int").alias("rank"), "score")
