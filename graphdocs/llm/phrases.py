"""Fixed phrases of each language: runs of two to four words that stand together more often than their parts suggest.

A phrase can't score higher than its first two words allow, nor than its last two do: the
longer phrase is no more frequent than they are, and its parts are no less.  So phrases grow
from the most promising word pairs first.  Only pairs whose bound reaches a threshold
are extended, and the threshold falls until enough phrases above it are settled.

Each step reads the corpus once.  Workers count phrases as runs of word hashes and
skip all that a table of fixed size rules out; Spark adds up the counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from graphdocs.llm.slots import slot_table, slots
from graphdocs.plans.tables import stored

LEAST_COUNT = 30
LONGEST = 4
KEPT = 2000
# Hundredths of a phrase's occurrences that lie in one longer phrase, from which on it is only part of that.
COVERED = 80
SCALE = 2_000_000

# What the workers know of a word or a word pair: it is frequent, phrases can start with it, phrases can end with it.
FREQUENT, STARTS, ENDS = 1, 2, 4

# Characters of text that a worker counts at once.
PORTION = 8_000_000

# Ends of a piece become full stops, which can't stand in words; the rest parts at white space.
_PIECE_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)


def hashed_words(texts: list[str], start: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words with their hashes, and the texts as places in that list; place 0 stands between pieces."""
    tokens = b" . ".join([text.encode().lower() for text in texts]).translate(_PIECE_ENDS).replace(b".", b" . ").split()
    place = dict.fromkeys(tokens)
    place.pop(b".", None)
    words = [b".", *place]
    place = {word: i for i, word in enumerate(words)}
    hashes = np.fromiter((xxh64_intdigest(word, start) for word in words), dtype=np.uint64, count=len(words))
    return words, hashes, np.fromiter(map(place.__getitem__, tokens), dtype=np.int64, count=len(tokens))


def runs(at: np.ndarray, size: int, pairs: np.ndarray) -> np.ndarray:
    """Where phrases of ``size`` words start that the table's entries for neighbouring words don't rule out."""
    starts = np.flatnonzero(pairs[: max(len(at) - size + 1, 0)] & FREQUENT)
    for k in range(1, size - 1):
        starts = starts[pairs[starts + k] & FREQUENT > 0]
    return starts if size == 2 else starts[(pairs[starts] & STARTS > 0) | (pairs[starts + size - 2] & ENDS > 0)]


def neighbours(at: np.ndarray, hashes: np.ndarray, table: np.ndarray, paired: bool) -> np.ndarray:
    """What the table says of each word with the next one: of both words, or of the ``paired`` two."""
    out = np.zeros(len(at), dtype=np.uint8)
    here = np.flatnonzero((at[:-1] > 0) & (at[1:] > 0))
    if paired:
        out[here] = table[slots(np.stack([hashes[at[here]], hashes[at[here + 1]]], axis=1))]
    else:
        known = table[slots(hashes[:, None])]
        out[here] = known[at[here]] & known[at[here + 1]]
    return out


def tally(at: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases at these places, as rows of word places, and how often each occurs."""
    key = at[starts]
    for k in range(1, size):
        if k > 1:
            key = np.unique(key, return_inverse=True)[1]
        key = key << 32 | at[starts + k]
    _, one, n = np.unique(key, return_index=True, return_counts=True)
    return at[starts[one][:, None] + np.arange(size)], n


def counted(documents: DataFrame, sizes: list[int], seed: int, table: np.ndarray | None = None) -> DataFrame:
    """``lang, phrase, word, n``: how often each phrase occurs, less those that ``table`` rules out.

    ``phrase`` holds eight bytes for each word, its hash.  Only single words have ``word``.
    """
    shared = None if table is None else documents.sparkSession.sparkContext.broadcast(table.tobytes())

    def rows(lang: str, phrases: np.ndarray, n: np.ndarray, words: list[bytes] | None = None) -> pa.RecordBatch:
        ends = np.arange(len(phrases) + 1, dtype=np.int32) * (8 * phrases.shape[1])
        packed = pa.Array.from_buffers(pa.binary(), len(phrases), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(phrases))])
        text = pa.nulls(len(phrases), pa.string()) if words is None else pa.array(words, pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([pa.array([lang]).take(np.zeros(len(phrases), dtype=np.int32)), packed, text, pa.array(n, pa.int64())], names=["lang", "phrase", "word", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if shared is None else np.frombuffer(shared.value, dtype=np.uint8)
        for batch in batches:
            frame = batch.to_pandas()
            portion = frame["text"].str.len().cumsum() // PORTION
            for (lang, _), texts in frame.groupby(["lang", portion], sort=False)["text"]:
                words, hashes, at = hashed_words(texts, xxh64_intdigest(lang.encode(), seed))
                if known is None:
                    yield rows(lang, hashes[1:, None], np.bincount(at, minlength=len(words))[1:], words[1:])
                    continue
                pairs = neighbours(at, hashes, known, max(sizes) > 2)
                for size in sizes:
                    phrases, n = tally(at, runs(at, size, pairs), size)
                    yield rows(lang, hashes[phrases], n)

    found = documents.mapInArrow(read, "lang STRING, phrase BINARY, word STRING, n BIGINT")
    columns = [F.sum("n").alias("n")] + ([F.min("word").alias("word"), F.max("word").alias("last")] if table is None else [])
    return found.groupBy("lang", "phrase").agg(*columns)


def ratio(together: Column, apart: Column) -> Column:
    """``SCALE * together / apart``, rounded down; the product may pass 64 bits."""
    return F.call_function("div", together.cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(7,0)"), apart.cast("decimal(20,0)"))


def first_words(phrase: str, words: Column) -> Column:
    return F.substring(F.col(phrase), F.lit(1), words * 8)


def last_words(phrase: str, after: Column) -> Column:
    return F.substring(F.col(phrase), after * 8 + 1, F.octet_length(phrase))


def with_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of ``lang, phrase, n``: the cut with the lowest score, ties to the shorter first part."""
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), (F.octet_length("phrase") / 8 - 1).cast("int"))).alias("k"))
    parts = cuts.select("*", first_words("phrase", F.col("k")).alias("left"), last_words("phrase", F.col("k")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    cut = F.min(F.struct(ratio(F.col("a"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    return parts.groupBy("lang", "phrase", "a").agg(cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def not_covered(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """The phrases less those that mostly occur within one longer phrase.

    Of the phrases around one, those with a single word more are the most frequent, so only they are compared.
    """
    words = (F.octet_length("phrase") / 8).cast("int")
    inner = longer.select("lang", F.explode(F.array(first_words("phrase", words - 1), last_words("phrase", F.lit(1)))).alias("phrase"), "n")
    most = inner.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    joined = phrases.join(most, ["lang", "phrase"], "left")
    return joined.where(F.col("around").isNull() | (100 * F.col("around") < COVERED * F.col("a"))).select(phrases.columns)


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases with their words in place of the hashes."""
    each = F.posexplode(F.transform(F.sequence(F.lit(0), (F.octet_length("phrase") / 8 - 1).cast("int")), lambda i: F.substring(F.col("phrase"), i * 8 + 1, F.lit(8))))
    parts = phrases.select("lang", "phrase", each.alias("at", "hash")).join(words.select("lang", F.col("phrase").alias("hash"), "word"), ["lang", "hash"])
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ")
    return phrases.join(parts.groupBy("lang", "phrase").agg(text.alias("text")), ["lang", "phrase"]).drop("phrase").withColumnRenamed("text", "phrase")


def distinctly_hashed(documents: DataFrame) -> tuple[int, DataFrame]:
    """A seed under which no two words of a language share a hash, and the ``lang, phrase, n, word`` of all words."""
    for seed in count():
        words = stored(counted(documents, [1], seed), "words")
        if words.where("word <> last").isEmpty():
            return seed, words.drop("last")
    raise AssertionError


def phrases(documents: DataFrame, kept: int = KEPT) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``kept`` best phrases of each language.

    Words are what white space parts in lower-cased text (A-Z only), and phrases
    don't reach over punctuation or line ends.  A phrase that occurs ``a`` times, at least 30,
    scores ``a`` over the sum of ``l`` and ``r``, the counts of its two parts, for the cut where that is
    least.  Phrases of which four fifths lie in one longer phrase are left out.  Ties
    go to the more frequent, then to the smaller phrase.  ``n`` counts the language's words.

    A null ``lang`` counts as ``und``, a null text as empty.  Repeated rows count
    repeatedly; other columns are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    seed, words = distinctly_hashed(texts)
    frequent = words.where(F.col("n") >= LEAST_COUNT).select("lang", "phrase", "n")
    table = slot_table(frequent.select(F.col("phrase").alias("key"), F.lit(FREQUENT).alias("flags")))
    pairs = stored(counted(texts, [2], seed, table).where(F.col("n") >= LEAST_COUNT), "word-pairs")
    pairs = stored(with_scores(pairs, frequent), "word-pairs")
    best, wanted = None, 2 * kept
    while best is None or not pairs.isEmpty():
        found, left = settled(texts, seed, frequent, pairs, kept, wanted)
        best = found if best is None else best.unionByName(found)
        pairs = stored(pairs.join(left, "lang", "left_semi"), "word-pairs")
        texts, wanted = texts.join(left, "lang", "left_semi"), wanted * 4
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled(best, words).withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= kept)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def settled(texts: DataFrame, seed: int, frequent: DataFrame, pairs: DataFrame, kept: int, wanted: int) -> tuple[DataFrame, DataFrame]:
    """The best phrases, ties included, of the languages that are settled, and the ``lang`` of the others.

    The threshold of a language is the score of its pair number ``wanted``.  Only
    pairs that longer phrases above it can start or end with are extended.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    last = pairs.select("lang", "score", F.row_number().over(order).alias("at")).where(F.col("at") <= wanted)
    least = stored(last.groupBy("lang").agg(F.when(F.count("*") < wanted, 0).otherwise(F.min("score")).alias("least")), "thresholds")
    held = pairs.join(least, "lang")
    bound = lambda part, flag: F.when(ratio(F.col("a"), F.col("a") + F.col(part)) >= F.col("least"), flag).otherwise(0)
    table = slot_table(held.select(F.col("phrase").alias("key"), (F.lit(FREQUENT) + bound("l", STARTS) + bound("r", ENDS)).alias("flags")))
    longer = stored(counted(texts, [*range(3, LONGEST + 1)], seed, table).where(F.col("n") >= LEAST_COUNT), "phrases")
    counts = frequent.unionByName(pairs.select("lang", "phrase", F.col("a").alias("n"))).unionByName(longer)
    above = held.drop("least").unionByName(with_scores(longer, counts)).join(least, "lang").where("score >= least")
    alone = stored(not_covered(above, longer), "phrases")
    enough = alone.groupBy("lang").agg(F.count("*").alias("n")).where(F.col("n") >= kept).select("lang")
    left = stored(least.where("least > 0").join(enough, "lang", "left_anti").select("lang"), "unsettled")
    top = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    ranked = alone.join(left, "lang", "left_anti").withColumn("at", F.rank().over(top)).where(F.col("at") <= kept)
    return stored(ranked.drop("at", "least"), "phrases"), left
