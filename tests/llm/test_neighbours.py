"""Nearest neighbours against brute force: recall on vectors without structure, exact results on clear groups."""

import os

import numpy as np

from graphdocs.llm.neighbours import nearest_neighbours


def brute(ids, vectors, every=50, nearest=5):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        cosines = units @ units[q]
        order = [i for i in np.lexsort((ids, -np.round(cosines, 12))) if i != q][:nearest]
        out[int(ids[q])] = [(int(ids[i]), float(cosines[i])) for i in order]
    return out


def results(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_given_vectors(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    frame = table.select("vec_id", "embedding").toPandas()
    want = brute(frame.vec_id.to_numpy(), np.stack(frame.embedding).astype(float))
    got = results(nearest_neighbours(table))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want), hits / 5 / len(want)


def test_groups_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 12))
    vectors = np.repeat(centres, 100, axis=0) + rng.normal(size=(4000, 12)) * 0.05
    vectors[100:110] = vectors[100]  # ties, which go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 12), (5100, [None] * 12), (5150, [float("nan")] * 12), (5200, [1.0]), (5250, [float("inf")] * 12), rows[0]]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id BIGINT, embedding ARRAY<DOUBLE>, vector STRING")
    got, want = results(nearest_neighbours(frame)), brute(np.arange(4000), vectors)
    assert got.keys() == want.keys()
    assert [i for i, _ in got[100]] == [101, 102, 103, 104, 105]
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    assert all(abs(s - dict(want[q])[i]) < 1e-12 for q in want for i, s in got[q] if i in dict(want[q]))


def test_few_rows(spark):
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>"
    assert results(nearest_neighbours(spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], schema))).keys() == {0}
    assert len(results(nearest_neighbours(spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0])], schema)))[0]) == 2
    for rows in [], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]:
        assert nearest_neighbours(spark.createDataFrame(rows, schema)).count() == 0
