"""Hard negatives against a plain ranking of all rows, on made-up vectors."""

import math
import random

import numpy as np
import pytest

from graphdocs.llm import hard_negatives as hn

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, score STRING"


def expected(rows, every):
    sound = {}
    for i, vector, label, _ in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            sound[i] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    out = []
    for a, (anchor, label) in sound.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(anchor, v)), i) for i, (v, _) in sound.items() if i != a)
        for score, positive in [r for r in ranked if sound[r[1]][1] == label][:5]:
            near = [r for r in ranked if sound[r[1]][1] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            out += [(a, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(near[:3])]
    return sorted(out)


@pytest.mark.parametrize("scale", [0.2, 30, 1e5])
def test_negatives_equal_a_plain_ranking(spark, scale, monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 70)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 9)
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(12)] for _ in range(4)]
    rows = []
    for i in range(260):
        # Rounded, so that scores tie.
        vector = [scale * round(x + pick.gauss(0, 0.5), 1) for x in centres[i % 4]]
        rows.append((i, vector, None if i % 41 == 3 else pick.randrange(3), "x"))
    rows += [(400 + i, rows[10][1], i % 2, None) for i in range(30)]
    rows += [(500, None, 1, None), (505, [None] * 12, 1, None), (510, [float("nan")] * 12, 1, None), (515, [float("inf")] * 12, 1, None), (520, [], 1, None), (525, [1.0], 1, None), (None, rows[0][1], 1, None)]
    got = hn.hard_negatives(spark.createDataFrame([*rows, rows[7]], SCHEMA), every=5)
    want = expected(rows, 5)
    assert len(want) > 300
    assert sorted(map(tuple, got.collect())) == want


def test_few_rows(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hn.hard_negatives(spark.createDataFrame([(50, [1.0], 1, None)], SCHEMA)).count() == 0


def test_packed_scores_are_exact():
    pick = np.random.default_rng(1)
    for bits in (3, 12, 24, 40):
        rows, anchors = (pick.integers(-(1 << bits), 1 << bits - 1, size=(n, 7)) for n in (33, 10))
        packed = hn.Packed(rows, int(anchors.min()), int(anchors.max()))
        want = np.array([[sum(int(x) * int(y) for x, y in zip(a, r)) for r in rows] for a in anchors], dtype=object)
        if abs(want).max() < 1 << 62:
            assert (packed.scores(anchors) == want).all()
    assert hn.Packed(np.array([[1, -2]]), -9, 9).fields > 2
