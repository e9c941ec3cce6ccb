"""Near duplicates by SimHash: fingerprints that differ in few bits, found around anchor points.

Two fingerprints with at most three differing bits have at most one of them in
one of their two halves.  Each half is covered by anchors, the words of a
Hamming code: no half is more than one bit from its nearest anchor.  A half is
copied to every anchor within two bits (the covering radius and the one bit
that may differ), so the anchor next to one of two close halves also has the
other.  Fingerprints are then compared anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from graphdocs.operators.components import connected_components
from graphdocs.plans.tables import stored

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42

# Anchors with more fingerprints than this are compared in blocks of this size, two at a time.
BLOCK = 2000

_CODE_BITS = 31


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half the hashes of a text's word shingles, as a signed number; 0 without words.

    A-Z count as lower case; ASCII white space parts words.  A text of fewer
    words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint of the whole text."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [fingerprint(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": np.array(bits, dtype=np.int64)})

    return documents.select("doc_id", "text").mapInPandas(read, "doc_id BIGINT, bits BIGINT")


def anchor_flips() -> list[list[int]]:
    """For each syndrome of the Hamming code on 31 bits, and one bit beside it, the flips that lead to anchors.

    The nearest anchor comes first, then all others within two bits.  Bit i - 1
    stands at position i, and the syndrome is the position of the wrong bit.
    """
    bit = [0] + [1 << i for i in range(_CODE_BITS)]
    beside = 1 << _CODE_BITS
    return [
        [bit[wrong], bit[wrong] | beside]
        + [bit[i] | bit[i ^ wrong] for i in range(1, _CODE_BITS + 1) if wrong and i < i ^ wrong]
        for wrong in range(_CODE_BITS + 1)
    ]


def syndrome(half: Column) -> Column:
    total = F.lit(0)
    for k in range(5):
        checked = sum(1 << (i - 1) for i in range(1, _CODE_BITS + 1) if i >> k & 1)
        total = total + F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(checked))) % 2, k)
    return total


def at_anchors(prints: DataFrame) -> DataFrame:
    """``node, bits, anchor, nearest``: each fingerprint at every anchor near one of its halves."""
    flips = F.array(*[F.array(*[F.lit(f).cast("bigint") for f in row]) for row in anchor_flips()])
    halves = prints.select(
        "node", "bits", F.posexplode(F.array(F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("bits", 32))).alias("side", "half")
    )
    near = halves.select("node", "bits", "side", "half", F.posexplode(F.element_at(flips, syndrome(F.col("half")) + 1)).alias("rank", "flip"))
    anchor = F.col("half").bitwiseXOR(F.col("flip")) + F.shiftleft(F.col("side").cast("bigint"), 32)
    return near.select("node", "bits", anchor.alias("anchor"), (F.col("rank") == 0).alias("nearest"))


def blocks(members: DataFrame) -> DataFrame:
    """The members of anchors that can hold a pair, with the block pair (``one``, ``two``) to compare them in.

    A crowded anchor is cut into blocks, and each pair of blocks is compared
    on its own, so no task gets a whole crowd.  There can be more anchors than
    documents, so their sizes are merged in rather than broadcast.
    """
    sizes = members.groupBy("anchor").agg(F.count("*").alias("n"), F.max("nearest").alias("used")).where("n > 1 AND used")
    cut = members.join(sizes.hint("merge"), "anchor").withColumn("parts", F.ceil(F.col("n") / BLOCK)).withColumn("own", F.pmod(F.xxhash64("bits"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    return cut.select("anchor", "node", "bits", "own", other.alias("other")).select(
        "anchor", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node", "bits"
    )


def forest(nodes: np.ndarray, bits: np.ndarray, most_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints within ``most_bits`` of each other, one fewer than each group has members."""
    left = np.arange(len(bits))
    while len(left):
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            at, reached = reached[0], reached[1:]
            close = np.bitwise_count(bits[left] ^ bits[at]) <= most_bits
            yield from ((int(nodes[at]), int(nodes[i])) for i in left[close])
            reached, left = np.append(reached, left[close]), left[~close]


def links(members: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``a, b``: links between close fingerprints of each block pair."""
    keys = ["anchor", "one", "two"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last group, which may go on in the next batch
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            same = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            yield found(rows[~same])
            rest = rows[same]
        if rest is not None:
            yield found(rest)

    def found(rows: pd.DataFrame) -> pd.DataFrame:
        key = rows[keys].to_numpy()
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1))[: len(key)])
        ends = np.append(starts[1:], len(key))[: len(starts)]
        nodes, bits = rows["node"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= most_bits] if len(pairs) else pairs
        out = [*zip(nodes[pairs].tolist(), nodes[pairs + 1].tolist(), strict=True)] if len(pairs) else []
        for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
            if b - a > 2:
                out += forest(nodes[a:b], bits[a:b], most_bits)
        return pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)

    together = members.repartition(*keys).sortWithinPartitions(*keys)
    return together.mapInPandas(compare, "a BIGINT, b BIGINT").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: each document with the smallest id it is linked to, at least its own.

    Documents link if their fingerprints differ in at most three bits, and so
    in turn do all in a chain of links.  Null, empty and blank texts have
    fingerprint zero and link like any other.  Equal fingerprints are compared
    once; repeated rows give repeated rows; other columns are ignored.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprints")
    found = connected_components(links(blocks(at_anchors(distinct))), "a", "b")
    groups = distinct.join(found.hint("merge"), "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups.hint("merge"), "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
