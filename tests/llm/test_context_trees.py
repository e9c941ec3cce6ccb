"""Scores against a plain context-tree weighting, its sum over all texts, and held-out texts."""

import os
import zlib
from collections import Counter, defaultdict
from math import exp, isclose, lgamma, log, log10

import pytest
from pyspark.sql import functions as F

from graphdocs.llm.context_trees import scores


def plain_scores(texts, depth=4):
    """Weights every context of every binary choice, one text after another."""
    counts = defaultdict(lambda: [0, 0])

    def choices(text):
        data = b"\xff" * depth + text.encode() + b"\xff"
        for i in range(depth, len(data)):
            for k in range(8):
                yield data[i - depth:i], 1 << k | data[i] >> 8 - k, data[i] >> 7 - k & 1

    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    longer = defaultdict(set)
    for i, text in texts.items():
        for context, node, bit in choices(text or ""):
            for d in range(depth + 1):
                counts[context[depth - d:], node][bit] += not held[i]
                if d:
                    longer[context[depth - d + 1:], node].add((context[depth - d:], node))

    def evidence(a, b):
        return lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - 2 * lgamma(0.5)

    coded, own = {}, {}
    for key in sorted(counts, key=lambda key: -len(key[0])):
        alone = evidence(*counts[key])
        if len(key[0]) == depth:
            coded[key], own[key] = alone, 1.0
        else:
            below = sum(coded[child] for child in longer[key])
            top = max(alone, below)
            coded[key] = log(0.5) + top + log(exp(alone - top) + exp(below - top))
            own[key] = exp(log(0.5) + alone - coded[key])

    out = {}
    for i, text in texts.items():
        out[i] = 0.0
        for context, node, bit in choices(text or ""):
            chance, left, last = 0.0, 1.0, 0.5
            for d in range(depth + 1):
                key = context[depth - d:], node
                a, b = counts[key]
                last = (b + 0.5) / (a + b + 1) if a + b or not d else last
                chance, left = chance + left * own[key] * last, left * (1 - own[key])
            out[i] += log10(chance if bit else 1 - chance)
    words = {i: [*(text or "").encode().lower().split(), None] for i, text in texts.items()}
    seen = Counter(w for i in texts if not held[i] for w in words[i])
    taught = sum(seen.values())
    base = {i: sum(log10((seen[w] + 0.1) / (taught + 0.1 * (len(seen) + 1))) for w in words[i]) for i in texts}
    return {i: (held[i], len(words[i]), sum(seen[w] > 0 for w in words[i]), taught, base[i], out[i]) for i in texts}


def test_scores_are_those_of_the_plain_model(spark):
    texts = {i: f"the {'big ' * (i % 3)}cat no {i} sat\ton The mat é" for i in range(40)} | {50: None, 51: "", 52: "漢字 zzz", 53: "a" * 3000}
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id BIGINT, text STRING, bucket INT")
    got = {r.doc_id: tuple(r)[1:] for r in scores(frame).collect()}
    want = plain_scores(texts)
    assert got.keys() == want.keys()
    for i, row in want.items():
        assert got[i][:4] == row[:4]
        assert isclose(got[i][4], row[4], rel_tol=1e-9, abs_tol=1e-9) and isclose(got[i][5], row[5], rel_tol=1e-6), i


def test_held_out_texts_are_coded_better_than_by_words(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    score, base = scores(documents).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base


def test_empty_table(spark):
    assert scores(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0
