"""Benchmark passages in training documents, found by winnowing.

Of every six neighbouring 5-word hashes the smallest is kept, so any ten words
that a document shares with a benchmark item also share a kept hash.  Joined
hashes say where an item may lie in a document.  There the two are compared
word by word, and every run of at least ten equal words is a hit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdocs.functions.once import with_once
from graphdocs.plans.tables import stored

WINDOW_WORDS = 10
GRAM_WORDS = 5

# Runs of digits, lower-case letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A kept hash carries its place in the low bits of one number.
_PLACE = (1 << 31) - 1


def exact_words(text: Column) -> Column:
    """Words after putting A-Z, and no other letter, in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def loose_words(text: Column) -> Column:
    """As many words, all letters in lower case: far quicker, and equal wherever the exact words are.

    Sigma is replaced first because its lower case depends on what follows.
    """
    return F.regexp_extract_all(F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("Σ"), F.lit("σ"))), F.lit(WORD), 0)


def each(first: Column, last: Column, make) -> Column:
    """``make`` of every whole number from ``first`` to ``last``; none if ``last`` is smaller."""
    return F.when(last >= first, F.transform(F.sequence(first, last), make)).otherwise(F.array())


def grams(words: Column, size: int) -> Column:
    """For each place the hash of ``size`` words, with the place in its low bits."""

    def one(i: Column) -> Column:
        return F.xxhash64(F.lit(size), F.slice(words, i + 1, size)).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("bigint"))

    return each(F.lit(0), F.size(words) - size, one)


def kept(texts: DataFrame, short: list[int]) -> DataFrame:
    """``id, n_words, marks``: the kept hashes of each text, and all hashes of as many words as a ``short`` item has."""
    words = with_once(texts.select("id", "text"), "words", loose_words(F.col("text")))
    hashed = with_once(words, "grams", grams(F.col("words"), GRAM_WORDS))
    reach = WINDOW_WORDS - GRAM_WORDS + 1
    least = each(F.lit(0), F.size("grams") - reach, lambda i: F.array_min(F.slice("grams", i + 1, reach)))
    marks = F.concat(F.array_distinct(least), *[grams(F.col("words"), size) for size in short])
    return hashed.select("id", F.size("words").cast("bigint").alias("n_words"), marks.alias("marks"))


def spread(marks: DataFrame, name: str, place: str) -> DataFrame:
    """One row for each kept hash: ``hash``, the text's id as ``name`` and where it stands as ``place``."""
    rows = marks.select(F.col("id").alias(name), F.explode("marks").alias("mark"))
    return rows.select(name, F.shiftright("mark", 31).alias("hash"), F.col("mark").bitwiseAND(F.lit(_PLACE)).cast("int").alias(place))


def hits(documents: DataFrame, benchmark: DataFrame, short: list[int], marks: DataFrame) -> DataFrame:
    """``id, words, items``: places of hit words and ids of the items found, for each contaminated text."""
    items = stored(benchmark.select("item", "id", exact_words(F.col("text")).alias("item_words")).where(F.size("item_words") > 0), "benchmark")
    item_marks = stored(spread(kept(benchmark, short), "id", "at_item"), "benchmark-marks")
    found = spread(marks, "doc_id", "at").join(item_marks, "hash")
    # A document and an item are compared once along each offset between them.
    offsets = stored(found.select("doc_id", "id", (F.col("at") - F.col("at_item")).alias("offset")).distinct(), "offsets")
    placed = offsets.join(items, "id").groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list(F.struct("item", "item_words", "offset")).alias("candidates")
    )
    suspects = documents.join(offsets.select(F.col("doc_id").alias("id")).distinct(), "id", "left_semi")
    both = with_once(suspects, "words", exact_words(F.col("text"))).join(placed, "id")

    def equal_runs(c: Column) -> Column:
        size = F.least(F.size(c.item_words), F.lit(WINDOW_WORDS))
        first = F.greatest(F.lit(0), -c.offset)
        last = F.least(F.size(c.item_words), F.size("words") - c.offset) - size
        same = lambda i: F.slice("words", c.offset + i + 1, size) == F.slice(c.item_words, i + 1, size)
        starts = F.when(last >= first, F.filter(F.sequence(first, last), same)).otherwise(F.array())
        covered = F.transform(starts, lambda i: F.sequence(c.offset + i, c.offset + i + size - 1))
        return F.struct(c.item.alias("item"), F.array_distinct(F.flatten(covered)).alias("covered"))

    runs = with_once(both.select("id", "words", "candidates"), "runs", F.filter(F.transform("candidates", equal_runs), lambda r: F.size(r.covered) > 0))
    return runs.where(F.size("runs") > 0).select(
        "id",
        F.array_distinct(F.flatten("runs.covered")).alias("words"),
        F.array_sort(F.array_distinct("runs.item")).alias("items"),
    )


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` of every document.

    An item of fewer than ten words is found where all its words stand.  Null
    and empty texts have no words and are clean; items without words are never
    found, and an item without an id counts as the empty id.  A ``doc_id``
    stands for one text; repeated rows give repeated rows, and other columns
    are ignored.
    """
    numbered = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").distinct()
    numbered = stored(numbered.select("item", F.xxhash64("item", "text").alias("id"), "text"), "benchmark")
    sizes = numbered.select(F.size(exact_words(F.col("text"))).alias("n")).where(f"n BETWEEN 1 AND {WINDOW_WORDS - 1}")
    short = sorted(r.n for r in sizes.distinct().collect())
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    marks = stored(kept(texts, short), "marks")
    found = hits(texts.distinct(), numbered, short, marks).select(
        "id", F.size("words").cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.concat_ws(",", "items").alias("listed")
    )
    return marks.join(found, "id", "left").select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce("listed", F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
