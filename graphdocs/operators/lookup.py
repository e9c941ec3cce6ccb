"""Batch entity lookup over the keyword index: exact, one-typo and type-ahead answers, and reports.

Lookups are answered once per distinct normalised query and the answers
joined back to the log, so a popular query is ranked once however often it
is asked.  Every top-k is a ``row_number`` window with a literal bound, which
Spark plans as a group limit applied before the shuffle: a hot key sends at
most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphdocs.functions.text import lookup_norm
from graphdocs.operators.reports import popularity

DEFAULT_HITS = 5
PREFIX_LENGTH = 20
PREFIX_HITS = 10
FUZZY_MIN_LENGTH = 4


def keyword_index(documents: DataFrame) -> DataFrame:
    """``keyword, uri, popularity``: each entity under each distinct norm of its keywords, empty norms left out.

    All lookups read this table.  Popularity comes from the same document row,
    so ranking needs no join back to the documents.
    """
    exploded = documents.select(
        "uri", popularity(F.col("ref_count")).alias("popularity"), F.explode("surface_form_keyword").alias("kw")
    )
    normed = exploded.select(lookup_norm(F.col("kw")).alias("keyword"), "uri", "popularity").where(F.col("keyword") != "")
    return normed.groupBy("keyword", "uri").agg(F.max("popularity").alias("popularity"))


def normalised_lookups(lookups: DataFrame) -> DataFrame:
    """Lookups with a non-empty norm: ``lookup_id, qnorm, hits`` (hits: max_hits, 5 when null)."""
    return (
        lookups.select(
            "lookup_id",
            lookup_norm(F.col("query_text")).alias("qnorm"),
            F.coalesce(F.col("max_hits"), F.lit(DEFAULT_HITS)).alias("hits"),
        )
        .where(F.col("qnorm").isNotNull() & (F.col("qnorm") != ""))
    )


def _largest_cut(queries: DataFrame) -> int:
    """The largest answer count any lookup asks for (one number, one small job)."""
    top = queries.agg(F.max("hits")).first()[0]
    return max(int(top or 0), 0)


def _top_per_query(candidates: DataFrame, order: list[Column], cut: int) -> DataFrame:
    w = Window.partitionBy("qnorm").orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= cut)


def _answer(queries: DataFrame, ranked: DataFrame, extra: list[str]) -> DataFrame:
    joined = queries.join(ranked, "qnorm").where(F.col("rank") <= F.col("hits"))
    return joined.select("lookup_id", F.col("rank").cast("int").alias("rank"), "uri", *extra)


def mention_lookup(lookups: DataFrame, keywords: DataFrame) -> DataFrame:
    """Per lookup, documents with a keyword whose norm equals the query's, most popular first."""
    queries = normalised_lookups(lookups).checkpoint()
    cut = _largest_cut(queries)
    distinct_q = queries.select("qnorm").distinct()
    candidates = distinct_q.join(keywords.withColumnRenamed("keyword", "qnorm"), "qnorm").select("qnorm", "uri", "popularity")
    ranked = _top_per_query(candidates, [F.col("popularity").desc(), F.col("uri").asc()], cut)
    return _answer(queries, ranked, [])


def deletion_variants(text: Column) -> Column:
    """The text itself and every string made by deleting one code point from it."""
    deleted = F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(2147483647))),
    )
    return F.array_distinct(F.array_union(F.array(text), F.coalesce(deleted, F.array().cast("array<string>"))))


def fuzzy_candidates(queries: DataFrame, norms: DataFrame) -> DataFrame:
    """``(qnorm, uri, distance, popularity)``: exact matches for every query, and matches within one
    edit for queries of four or more code points; ``norms`` holds ``uri, norm, popularity``.

    Candidates of one edit share a deletion variant (symmetric deletion), so
    an equi-join on variants finds them all without comparing all pairs;
    ``levenshtein`` then keeps those truly within one edit.  Keywords get
    variants only if some query is as long, give or take one, and variants have three or
    more code points, so short keys never turn hot.
    """
    distinct_q = queries.select("qnorm").distinct()
    exact = distinct_q.join(norms.withColumnRenamed("norm", "qnorm"), "qnorm").select(
        "qnorm", "uri", F.lit(0).alias("distance"), "popularity"
    )
    long_q = distinct_q.where(F.length("qnorm") >= FUZZY_MIN_LENGTH)
    q_var = long_q.select("qnorm", F.explode(deletion_variants(F.col("qnorm"))).alias("v"))
    lengths = long_q.select(F.explode(F.array(*[F.length("qnorm") + d for d in (-1, 0, 1)])).alias("length")).distinct()
    k_var = (
        norms.withColumn("length", F.length("norm")).join(lengths, "length", "left_semi")
        .select("uri", "norm", "popularity", F.explode(deletion_variants(F.col("norm"))).alias("v"))
        .where(F.length("v") >= FUZZY_MIN_LENGTH - 1)
    )
    near = (
        q_var.join(k_var, "v").select("qnorm", "norm", "uri", "popularity").distinct()
        .withColumn("distance", F.levenshtein("qnorm", "norm"))
        .where(F.col("distance") <= 1)
        .select("qnorm", "uri", "distance", "popularity")
    )
    return exact.unionByName(near).groupBy("qnorm", "uri").agg(
        F.min("distance").alias("distance"), F.max("popularity").alias("popularity")
    )


def fuzzy_mention_lookup(lookups: DataFrame, keywords: DataFrame, cut_hits: bool = True) -> DataFrame:
    """Per lookup, documents within one typing error, by distance, popularity, then uri.

    With ``cut_hits=False`` every candidate is returned (ranked), not only the
    first ``max_hits``.
    """
    queries = normalised_lookups(lookups).checkpoint()
    candidates = fuzzy_candidates(queries, keywords.withColumnRenamed("keyword", "norm"))
    order = [F.col("distance").asc(), F.col("popularity").desc(), F.col("uri").asc()]
    if cut_hits:
        ranked = _top_per_query(candidates, order, _largest_cut(queries))
        return _answer(queries, ranked, ["distance"])
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("qnorm").orderBy(*order)))
    joined = queries.join(ranked, "qnorm")
    return joined.select("lookup_id", F.col("rank").cast("int").alias("rank"), "uri", "distance", "popularity")


def autocomplete_prefixes(keywords: DataFrame) -> DataFrame:
    """``prefix, rank, uri``: for each keyword prefix of 1 to 20 code points, the ten most popular entities.

    Prefixes that several keywords of an entity share are merged within its
    row, so the ranking cuts each task's prefixes to ten before they move.
    """
    by_uri = keywords.groupBy("uri").agg(F.max("popularity").alias("popularity"), F.collect_list("keyword").alias("keywords"))
    longest = lambda k: F.sequence(F.lit(1), F.least(F.length(k), F.lit(PREFIX_LENGTH)))
    own = F.flatten(F.transform("keywords", lambda k: F.transform(longest(k), lambda i: F.substring(k, F.lit(1), i))))
    prefixes = by_uri.select("uri", "popularity", F.explode(F.array_distinct(own)).alias("prefix"))
    w = Window.partitionBy("prefix").orderBy(F.col("popularity").desc(), F.col("uri").asc())
    return (
        prefixes.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= PREFIX_HITS)
        .select("prefix", F.col("rank").cast("int").alias("rank"), "uri")
    )


def prefix_lookup(lookups: DataFrame, prefix_table: DataFrame) -> DataFrame:
    """Answer lookups as type-ahead requests: the prefix table's rows for the query's first 20 code points."""
    queries = normalised_lookups(lookups).withColumn("prefix", F.substring("qnorm", 1, PREFIX_LENGTH))
    joined = queries.join(prefix_table, "prefix").where(F.col("rank") <= F.least(F.col("hits"), F.lit(PREFIX_HITS)))
    return joined.select("lookup_id", "rank", "uri")


def zero_hit_queries(lookups: DataFrame, keywords: DataFrame) -> DataFrame:
    """Normalised queries no keyword matches exactly, with lookups, sessions and first/last time asked."""
    asked = lookups.select("session_key", "asked_at", lookup_norm(F.col("query_text")).alias("query_norm")).where(
        F.col("query_norm").isNotNull() & (F.col("query_norm") != "")
    )
    known = keywords.select(F.col("keyword").alias("query_norm")).distinct()
    missed = asked.join(known, "query_norm", "left_anti")
    return missed.groupBy("query_norm").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.countDistinct("session_key").alias("sessions"),
        F.min("asked_at").alias("first_asked"),
        F.max("asked_at").alias("last_asked"),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def lookup_hit_rate(lookups: DataFrame, answers: DataFrame) -> DataFrame:
    """Per UTC day: lookups, those with an exact hit, clicked, clicked among the answers, hit rate."""
    clicked = lookups.select("lookup_id", "clicked_uri")
    per_lookup = answers.join(clicked, "lookup_id").groupBy("lookup_id").agg(
        F.max(F.coalesce(F.col("uri") == F.col("clicked_uri"), F.lit(False))).alias("click_in")
    )
    flagged = lookups.join(per_lookup, "lookup_id", "left").select(
        utc_day(F.col("asked_at")).alias("day"),
        F.col("click_in").isNotNull().alias("hit"),
        F.col("clicked_uri").isNotNull().alias("clicked"),
        F.coalesce(F.col("click_in"), F.lit(False)).alias("click_in"),
    )
    daily = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.count(F.when(F.col("hit"), 1)).alias("with_hit"),
        F.count(F.when(F.col("clicked"), 1)).alias("clicked"),
        F.count(F.when(F.col("click_in"), 1)).alias("clicked_in_answer"),
    )
    return daily.withColumn("hit_rate", F.col("with_hit") / F.col("lookups"))


def ambiguous_surface_forms(keywords: DataFrame) -> DataFrame:
    """Normalised keywords held by two or more documents, with the complete sorted uri list."""
    grouped = keywords.groupBy(F.col("keyword").alias("form")).agg(
        F.array_sort(F.collect_set("uri")).alias("uris")
    )
    return grouped.select("form", F.size("uris").cast("bigint").alias("entities"), "uris").where(F.col("entities") >= 2)


def query_reformulations(lookups: DataFrame, keywords: DataFrame) -> DataFrame:
    """``query_norm, uri, reformulations, sessions, known``: unclicked queries with what was clicked after rewording.

    The answer to an unclicked query is the next click of its session.  ``known`` tells whether
    the entity has the query among its keywords already.
    """
    norm = F.coalesce(lookup_norm(F.col("query_text")), F.lit("")).alias("query_norm")
    asked = lookups.where("session_key IS NOT NULL").select("session_key", "lookup_id", "asked_at", "clicked_uri", norm)
    # In reverse order the next click is the last one seen, which Spark keeps as it goes.
    seen = Window.partitionBy("session_key").orderBy(F.desc("asked_at"), F.desc("lookup_id")).rowsBetween(Window.unboundedPreceding, -1)
    click = F.when(F.col("clicked_uri").isNotNull(), F.struct("clicked_uri", "query_norm"))
    answered = asked.withColumn("answer", F.last(click, ignorenulls=True).over(seen))
    missed = answered.where("clicked_uri IS NULL AND query_norm <> '' AND answer.query_norm <> query_norm")
    counted = missed.groupBy("query_norm", F.col("answer.clicked_uri").alias("uri")).agg(
        F.count("*").alias("reformulations"), F.countDistinct("session_key").alias("sessions")
    )
    known = keywords.select(F.col("keyword").alias("query_norm"), "uri", F.lit(True).alias("known"))
    return counted.join(known, ["query_norm", "uri"], "left").withColumn("known", F.coalesce("known", F.lit(False)))
