"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns each vector into a binary code.  Codes are cut into
substrings, each with its own index: if two codes differ in few bits, some
substring differs in fewer still, so looking up substrings near the query's
finds every code within the radius.  These are ranked by their cosine.

The index is dealt out in blocks and so are the queries; every pair of blocks
is searched as one task, whatever the vectors look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
SUBSTRINGS = 4
BLOCK_ROWS = 2000
BLOCK_QUERIES = 4000
FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class Fitting:
    """``sample`` vectors fit the rotation.  The radius is that which holds ``recall`` of the sample's own neighbours."""

    sample: int = 4000
    recall: float = 0.95
    rounds: int = 30


@dataclass(frozen=True)
class Coder:
    """Turns unit vectors into codes; ``radius`` is how many bits near neighbours may differ in."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def codes(self, units: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(units), BITS), dtype=bool)
        bits[:, : self.rotation.shape[1]] = (units - self.centre) @ self.rotation > 0
        return np.packbits(bits, axis=1).view(np.uint64).ravel()


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit(sample: np.ndarray, nearest: int, how: Fitting = Fitting()) -> Coder:
    """Rotate the main axes of the sample so that rounding to signs loses least, then measure the radius."""
    units = unit(sample)
    centre = units.mean(axis=0)
    _, _, axes = np.linalg.svd(units - centre, full_matrices=False)
    main = axes[:BITS].T
    flat = (units - centre) @ main
    turn = np.linalg.qr(np.random.default_rng(11).normal(size=(main.shape[1],) * 2))[0]
    for _ in range(how.rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    coder = Coder(centre, main @ turn, BITS)
    codes = coder.codes(units)
    probes = np.arange(0, len(units), max(len(units) // 500, 1))
    cosines = units[probes] @ units.T
    cosines[np.arange(len(probes)), probes] = -2
    near = np.argsort(-cosines, axis=1)[:, : min(nearest, len(units) - 1)]
    apart = np.bitwise_count(codes[probes][:, None] ^ codes[near])
    radius = int(np.quantile(apart, how.recall, method="higher")) if apart.size else BITS
    return Coder(coder.centre, coder.rotation, radius)


class Index:
    """The substrings of a block's codes, each value with the rows that have it."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = [np.unique(part, return_inverse=True) for part in self.parts(codes)]

    @staticmethod
    def parts(codes: np.ndarray) -> Iterator[np.ndarray]:
        size = BITS // SUBSTRINGS
        return ((codes >> np.uint64(k * size)) & np.uint64((1 << size) - 1) for k in range(SUBSTRINGS))

    def within(self, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of queries and rows whose codes differ in at most ``radius`` bits."""
        share, extra = divmod(radius, SUBSTRINGS)
        possible = np.zeros((len(codes), len(self.codes)), dtype=bool)
        for k, (part, (values, rows)) in enumerate(zip(self.parts(codes), self.tables, strict=True)):
            most = share if k <= extra else share - 1
            possible |= (np.bitwise_count(part[:, None] ^ values) <= most)[:, rows]
        query, row = np.nonzero(possible)
        close = np.bitwise_count(codes[query] ^ self.codes[row]) <= radius
        return query[close], row[close]


def search(queries: pd.DataFrame, rows: pd.DataFrame, coder: Coder, nearest: int) -> pd.DataFrame:
    """The ``nearest`` rows of a block for each query; the radius grows for queries that find too few."""
    vectors, asked = (np.stack(x["vector"].to_numpy()).astype(np.float64) for x in (rows, queries))
    ids, asked_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    index, codes = Index(coder.codes(unit(vectors))), coder.codes(unit(asked))
    norms, asked_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(asked, axis=1)
    out = []
    for at in range(0, len(asked), 200):
        left, radius = np.arange(at, min(at + 200, len(asked))), coder.radius
        while len(left):
            query, row = index.within(codes[left], radius)
            query = left[query]
            other = asked_ids[query] != ids[row]
            query, row = query[other], row[other]
            enough = np.isin(left, np.flatnonzero(np.bincount(query, minlength=len(asked)) >= nearest)) | (radius >= BITS)
            take = np.isin(query, left[enough])
            query, row = query[take], row[take]
            score = np.einsum("ij,ij->i", asked[query], vectors[row]) / (asked_norms[query] * norms[row])
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best = rank < nearest
            out.append(pd.DataFrame({"query_id": asked_ids[query[best]], "vec_id": ids[row[best]], "score": score[best]}))
            left, radius = left[~enough], min(radius + SUBSTRINGS, BITS)
    return pd.concat(out)


def usable(vectors: DataFrame) -> DataFrame:
    """One row for each ``vec_id`` whose vector has a direction: of the usual length, finite and not all zero."""
    given = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where("vec_id IS NOT NULL")
    sound = given.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    usual = sound.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("vector") == (usual.n if usual else 0)).dropDuplicates(["vec_id"])


def nearest_neighbours(vectors: DataFrame, every: int = 50, nearest: int = 5, how: Fitting = Fitting()) -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows of largest cosine for each row whose id is a multiple of ``every``.

    Ties go to the smaller id.  A query never finds itself.  Vectors that are
    null, zero, of an unusual length, or hold nulls or numbers that are not
    finite take no part; repeated ids count once; other columns are ignored.
    """
    rows = usable(vectors)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(how.sample).collect()
    if len(sample) < 2:
        return rows.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    coder = fit(np.array([r.vector for r in sample]), nearest, how)
    asked = rows.where(F.col("vec_id") % every == 0)
    row_blocks, query_blocks = -(-rows.count() // BLOCK_ROWS), -(-asked.count() // BLOCK_QUERIES)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own)
        return df.select("vec_id", "vector", block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    if not query_blocks:
        return rows.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    left = dealt(asked, "asked", query_blocks, "held", row_blocks).withColumn("held", F.col("held").cast("bigint"))
    right = dealt(rows, "held", row_blocks, "asked", query_blocks).withColumn("asked", F.col("asked").cast("bigint"))

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(queries, block, coder, nearest)

    found = left.groupBy("asked", "held").cogroup(right.groupBy("asked", "held")).applyInPandas(compare, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
