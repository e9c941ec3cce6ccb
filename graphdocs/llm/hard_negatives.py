"""Hard negatives for contrastive training: rows of another label that are nearly as close to an anchor as its positives.

Components are whole numbers, so scores are exact.  Several rows travel in one
wide number: their components, moved up so that none is negative, sit in separate bit
fields, wide enough for a full sum of products.  One multiplication by an anchor's
component then serves all of them, and the scores are read from the fields.

Anchors and rows are dealt out in blocks, and each pair of blocks is one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphdocs.plans.tables import stored

EVERY = 50
POSITIVES = 5
NEGATIVES = 3
# A negative has from 50 to 95 hundredths of its positive's score.
LEAST, MOST = 50, 95

BLOCK_ROWS = 8000
BLOCK_ANCHORS = 8000
AT_ONCE = 256

# Doubles hold whole numbers of this many bits exactly, and multiply them fastest.
EXACT_BITS = 53


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """The components times ``scale``, rounded down."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector``: one row for each id that has a label and a vector of finite components."""
    given = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = given.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows = sound.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    return rows.select("vec_id", "row.label", whole_numbers(F.col("row.embedding")).alias("vector"))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of equal length; shorter ones end in zeros."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy()).astype(np.int64).reshape(len(vectors), width)
    return np.array([[*v, *[0] * (width - len(v))] for v in vectors], dtype=np.int64)


class Packed:
    """Rows packed into wide numbers, for inner products with anchors whose components lie in a known range."""

    def __init__(self, rows: np.ndarray, lowest: int, highest: int):
        self.count, self.width = rows.shape
        self.sums = rows.sum(axis=1)
        self.low, self.anchor_low = int(rows.min(initial=0)), lowest
        moved = rows - self.low
        self.bits = max((self.width * int(moved.max(initial=0)) * (highest - lowest)).bit_length(), 1)
        self.fields = max(EXACT_BITS // self.bits, 1)
        self.kind = np.float64 if self.bits <= EXACT_BITS else object
        padded = np.zeros((-(-self.count // self.fields) * self.fields, self.width), dtype=np.int64)
        padded[: self.count] = moved
        parts = padded.reshape(-1, self.fields, self.width)
        self.wide = sum(parts[:, f].astype(self.kind) * (1 << f * self.bits) for f in range(self.fields)).T

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of each anchor with each row."""
        whole = object if self.kind is object else np.int64
        products, field = ((anchors - self.anchor_low).astype(self.kind) @ self.wide).astype(whole), (1 << self.bits) - 1
        apart = np.stack([products >> f * self.bits & field for f in range(self.fields)], axis=2)
        moved = apart.reshape(len(anchors), -1)[:, : self.count]
        totals, sums = anchors.sum(axis=1).astype(whole), self.sums.astype(whole)
        return (moved + self.low * totals[:, None] + self.anchor_low * (sums - self.width * self.low)).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``most`` allowed columns of each row with the highest scores, ties to the smaller id."""
    lowest = np.iinfo(np.int64).min
    held = np.where(allowed, scores, lowest)
    if held.shape[1] > most:
        allowed = allowed & (held >= np.partition(held, -most, axis=1)[:, [-most]])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < most
    return row[kept], column[kept]


def scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Runs of anchors with their scores against all rows."""
    width = max(map(len, [*anchors["vector"], *rows["vector"]]))
    asked = matrix(anchors["vector"], width)
    packed = Packed(matrix(rows["vector"], width), int(asked.min(initial=0)), int(asked.max(initial=0)))
    for at in range(0, len(asked), AT_ONCE):
        yield anchors.iloc[at : at + AT_ONCE], packed.scores(asked[at : at + AT_ONCE])


def positives_of(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for part, scores in scored(anchors, rows):
        asked = part["vec_id"].to_numpy()
        same = (part["label"].to_numpy()[:, None] == labels) & (asked[:, None] != ids)
        row, column = best(scores, same, ids, POSITIVES)
        yield pd.DataFrame({"anchor_id": asked[row], "positive_id": ids[column], "score": scores[row, column]})


def negatives_of(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for part, scores in scored(anchors, rows):
        asked = part["vec_id"].to_numpy()
        other = part["label"].to_numpy()[:, None] != labels
        for k in range(POSITIVES):
            has = np.array([len(p) > k for p in part["positives"]])
            if not has.any():
                break
            positive = [p[k] for p in part["positives"][has]]
            near = np.array([p["score"] for p in positive], dtype=object)
            lowest = np.array([-(-LEAST * s // 100) for s in near], dtype=np.int64)
            highest = np.array([MOST * s // 100 for s in near], dtype=np.int64)
            mine = scores[has]
            row, column = best(mine, other[has] & (mine >= lowest[:, None]) & (mine <= highest[:, None]), ids, NEGATIVES)
            yield pd.DataFrame({
                "anchor_id": asked[has][row], "positive_id": np.array([p["positive_id"] for p in positive])[row],
                "negative_id": ids[column], "positive_score": near[row].astype(np.int64), "negative_score": mine[row, column],
            })


def in_blocks(anchors: DataFrame, rows: DataFrame, compare, schema: str) -> DataFrame:
    """What ``compare`` yields for every block of anchors with every block of rows."""
    held, asked = (max(-(-df.count() // size), 1) for df, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # New names for the columns, because both sides can stem from one table.
    left = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], block(asked).alias("asked"), every(held).alias("held"))
    right = rows.select("*", every(asked).alias("asked"), block(held).alias("held"))
    columns = [part.split(" ")[0] for part in schema.split(", ")]

    def run(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = [] if some.empty or others.empty else [*compare(some, others)]
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in columns})

    return left.groupBy("asked", "held").cogroup(right.groupBy("asked", "held")).applyInPandas(run, schema)


def first(found: DataFrame, keys: list[str], score: str, row: str, most: int) -> DataFrame:
    """The ``most`` rows of highest score for each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, every: int = EVERY) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose ``vec_id`` is a multiple of ``every``.  The five other
    rows of an anchor's label with the highest scores are its positives; for each of them the three
    best rows of other labels follow that have 50 to 95 hundredths of its score.
    A score is the inner product of components in 256ths, rounded down; ties go to the smaller id.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part.  Of rows with one id the smallest counts.  Shorter vectors end in
    zeros.  Scores have to fit 64 bits.  Other columns are ignored.
    """
    rows = stored(usable(vectors), "vectors")
    anchors = rows.where(F.col("vec_id") % every == 0)
    found = in_blocks(anchors, rows, positives_of, "anchor_id BIGINT, positive_id BIGINT, score BIGINT")
    top = first(found, ["anchor_id"], "score", "positive_id", POSITIVES)
    listed = top.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))
    near = in_blocks(
        anchors.join(listed, "vec_id"), rows, negatives_of,
        "anchor_id BIGINT, positive_id BIGINT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT",
    )
    return first(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
