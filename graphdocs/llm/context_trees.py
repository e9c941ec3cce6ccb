"""Language-model scores by context-tree weighting over bytes.

A byte is eight binary choices.  Each choice is predicted from the bytes before
it, once for every context length up to ``depth``, by counting zeros and ones
in the training texts (Krichevsky-Trofimov estimates).  All lengths are mixed by
how well each would have coded those texts.

The model is as large as the corpus makes it, so no task holds it whole.
Texts are dealt into buckets; each bucket counts its own byte strings and words, the
counts of all buckets make the tree, and each bucket gets back the values of
what it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log, log10, pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from graphdocs.plans.tables import stored

DEPTH = 4

# Stands before and after each text; no UTF-8 text holds this byte.
EDGE = b"\xff"
END_WORD = b" "
SLICE = 1_000_000


def strings(texts: list[bytes], depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each byte with the ``depth`` bytes before it as one number, and the text it belongs to.

    The end of a text counts as one more byte.
    """
    data = np.frombuffer(EDGE * depth + b"".join(text + EDGE * depth for text in texts), dtype=np.uint8)
    sizes = np.array([[len(text) + 1, depth - 1] for text in texts]).ravel()
    owner = np.repeat(np.array([[i, -1] for i in range(len(texts))], dtype=np.int32).ravel(), sizes)
    for at in range(0, len(owner), SLICE):
        own = owner[at:at + SLICE]
        code = np.zeros(len(own), dtype=np.int64)
        for k in range(depth + 1):
            code = (code << 8) | data[at + k:at + k + len(own)]
        yield code[own >= 0], own[own >= 0]


def words_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END_WORD]


def word_keys(words: list[bytes]) -> np.ndarray:
    """Hashes of 63 bits, made negative to stand apart from byte strings."""
    return -1 - (np.array([xxh64_intdigest(word) for word in words], dtype=np.uint64) >> np.uint64(1)).view(np.int64)


def summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    labels, distinct = pd.factorize(keys)
    return distinct, np.bincount(labels, amounts, len(distinct)).astype(np.int64)


def counted(texts: pd.DataFrame, depth: int) -> pd.DataFrame:
    """All byte strings and words of a bucket, with how often its training texts hold them."""
    taught = ~texts["held_out"].to_numpy()
    data = [text.encode() for text in texts["text"]]
    parts = [summed(code, taught[own]) for code, own in strings(data, depth)]
    grams, n_grams = summed(*map(np.concatenate, zip(*parts, strict=True)))
    words: Counter[bytes] = Counter()
    for text, teaches in zip(data, taught, strict=True):
        words.update(words_of(text) if teaches else dict.fromkeys(words_of(text), 0))
    return pd.DataFrame({
        "bucket": texts["bucket"].iloc[0],
        "key": np.concatenate([grams, word_keys([*words])]),
        "n": np.concatenate([n_grams, [*words.values()]]).astype(np.int64),
    })


def scored(texts: pd.DataFrame, values: pd.DataFrame, depth: int, taught: int, known: int) -> pd.DataFrame:
    """Scores of a bucket's texts from the values of its byte strings and words."""
    data = [text.encode() for text in texts["text"]]
    grams, words = values[values["key"] >= 0], values[values["key"] < 0]
    place, chance = pd.Index(grams["key"]), grams["value"].to_numpy()
    score = np.zeros(len(data))
    for code, own in strings(data, depth):
        score += np.bincount(own, chance[place.get_indexer(code)], len(data))
    distinct = [*{word for text in data for word in words_of(text)}]
    counts = words["value"].to_numpy()[pd.Index(words["key"]).get_indexer(word_keys(distinct))]
    logs = dict(zip(distinct, np.log10((counts + 0.1) / (taught + 0.1 * (known + 1))).tolist(), strict=True))
    unknown = log10(0.1 / (taught + 0.1 * (known + 1)))
    rows = [[logs[word] for word in words_of(text)] for text in data]
    return pd.DataFrame({
        "doc_id": texts["doc_id"],
        "held_out": texts["held_out"],
        "n_tokens": [len(row) for row in rows],
        "n_known": [len(row) - row.count(unknown) for row in rows],
        "train_tokens": taught,
        "base_score": [sum(row) for row in rows],
        "score": score,
    })


def log_gamma(x: Column) -> Column:
    """Stirling's series, eight steps further on where it is exact to twelve digits."""
    y = x + 8
    far = (y - 0.5) * F.log(y) - y + 0.5 * log(2 * pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    steps = x
    for k in range(1, 8):
        steps = steps * (x + k)
    return far - F.log(steps)


def predicted(grams: DataFrame, depth: int) -> DataFrame:
    """``key`` and ``value``: log10 of the chance of each string's last byte after the others."""
    total = F.col("zeros") + F.col("ones")
    evidence = log_gamma(F.col("zeros") + 0.5) + log_gamma(F.col("ones") + 0.5) - log_gamma(total + 1.0) - log(pi)

    # A choice is known by the bits of the byte before it, after a leading 1; it takes the place of the byte.
    k, byte = F.col("k"), F.col("key").bitwiseAND(F.lit(255))
    choice = F.expr("shiftleft(1, k) | shiftright(key & 255, 8 - k)")
    one = F.expr("shiftright(key & 255, 7 - k) & 1")
    node = (F.col("key") - byte + choice).alias("node")
    choices = grams.select("key", "n", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("k")).select(node, "n", one.alias("one"))
    level = choices.groupBy("node").agg(F.sum(F.col("n") * (1 - F.col("one"))).alias("zeros"), F.sum(F.col("n") * F.col("one")).alias("ones"))
    levels = [stored(level.select("*", evidence.alias("coded"), F.lit(1.0).alias("own")), "context-tree")]
    for length in reversed(range(depth)):
        shorter = F.col("node").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1)).alias("node")
        up = levels[0].groupBy(shorter).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("coded").alias("longer"))
        up = up.withColumn("evidence", evidence)
        both = F.greatest("evidence", "longer") + F.log1p(F.exp(-F.abs(F.col("evidence") - F.col("longer")))) - log(2)
        up = up.withColumn("coded", both)
        levels.insert(0, stored(up.select("node", "zeros", "ones", "coded", F.exp(F.col("evidence") - log(2) - F.col("coded")).alias("own")), "context-tree"))

    # Down the tree: what shorter contexts predict so far, the weight they leave, and the last estimate
    # that rests on counts, which stands in for longer contexts that training never met.
    estimate = (F.col("ones") + 0.5) / (total + 1.0)
    mixed = levels[0].select("node", (F.col("own") * estimate).alias("chance"), (1 - F.col("own")).alias("left"), estimate.alias("last"))
    for length in range(1, depth + 1):
        above = mixed.withColumnRenamed("node", "above")
        own = F.when(total > 0, estimate).otherwise(F.col("last"))
        joined = levels[length].withColumn("above", F.col("node").bitwiseAND(F.lit((1 << 8 * length) - 1))).join(above, "above")
        mixed = joined.select(
            "node",
            (F.col("chance") + F.col("left") * F.col("own") * own).alias("chance"),
            (F.col("left") * (1 - F.col("own"))).alias("left"),
            own.alias("last"),
        )
    contexts = mixed.groupBy(F.shiftright("node", 8).alias("context")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("node").bitwiseAND(F.lit(255)).alias("choice"), "chance"))).alias("chances")
    )

    def step(total: Column, k: Column) -> Column:
        chance = F.element_at("chances", F.call_function("shiftright", byte + 256, 8 - k))
        one = F.call_function("shiftright", byte, 7 - k).bitwiseAND(F.lit(1))
        return total + F.log10(F.when(one == 1, chance).otherwise(1 - chance))

    value = F.aggregate(F.sequence(F.lit(0), F.lit(7)), F.lit(0.0), step)
    return grams.withColumn("context", F.shiftright("key", 8)).join(contexts, "context").select("key", value.alias("value"))


def scores(documents: DataFrame, depth: int = DEPTH) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every text.

    ``score`` is the log10 probability of the whole text, its end included,
    and ``-score * log2(10) / bytes`` the code length of a byte.  ``base_score`` is that of
    a model that draws lower-case words at random.  Both learn from the texts
    that are not held out, nine tenths by the checksum of their id.  Null texts
    are empty; repeated rows give repeated rows; other columns are ignored.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(
        "doc_id",
        F.coalesce("text", F.lit("")).alias("text"),
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0).alias("held_out"),
        F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).cast("int").alias("bucket"),
    )
    found = texts.groupBy("bucket").applyInPandas(lambda t: counted(t, depth), "bucket INT, key BIGINT, n BIGINT")
    totals = stored(found.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("bucket").alias("buckets")), "corpus-counts")
    words, grams = totals.where("key < 0"), totals.where("key >= 0")
    taught, known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    chances = grams.select("key", "buckets").join(predicted(grams.select("key", "n"), depth), "key")
    values = words.select("key", "buckets", F.col("n").cast("double").alias("value")).unionByName(chances)
    wanted = values.select("key", "value", F.explode("buckets").alias("bucket"))
    schema = "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT, base_score DOUBLE, score DOUBLE"
    return texts.groupBy("bucket").cogroup(wanted.groupBy("bucket")).applyInPandas(lambda t, v: scored(t, v, depth, taught, known), schema)
