"""Phrases against a plain count of all runs of words, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphdocs.llm import phrases as ph
from graphdocs.llm.slots import SLOT_BITS

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(documents, kept):
    f, total = defaultdict(Counter), Counter()
    for text, lang in documents:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^ \t]+", piece))
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                f[lang or "und"].update(words[i : i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, n in f.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= 30}
        covered = {q for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * n[q := p[i : i + k]]}
        rows = []
        for p, a in often.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:kept], 1)]
    return sorted(out)


def made_up(pick, many):
    """Texts in which some runs of words stand together more often than by chance."""
    common = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "x'y", "\x1c", "\xa0z"]
    fixed = [pick.choices(common, k=pick.randrange(2, 7)) for _ in range(30)]
    for _ in range(many):
        words = []
        while len(words) < pick.randrange(5, 200):
            words += pick.choice(fixed) if pick.random() < 0.3 else [pick.choice(common)]
            words[-1] += pick.choice([""] * 12 + [".", ",", "\n", "\r", "\x0b", ";;"])
        yield pick.choice([" ", "  ", " \t"]).join(words).replace("w1", "W1"), pick.choice(["en", "en", "fr", None])


@pytest.mark.parametrize("kept", [5, 60, 3000])
def test_phrases_equal_a_plain_count(spark, kept, monkeypatch):
    monkeypatch.setattr(ph, "PORTION", 5_000)
    documents = [*made_up(random.Random(kept), 700), (None, "en"), ("", "de"), (None, None), ("a b " * 4000, "xx"), ("z" * 9000, "en")]
    frame = spark.createDataFrame([(t, lang, 1) for t, lang in documents], "text STRING, lang STRING, n INT").repartition(5)
    want = expected(documents, kept)
    assert len(want) > min(2 * kept, 70)
    assert sorted(map(tuple, ph.phrases(frame, kept).collect())) == want


def test_a_table_with_all_slots_taken_rules_nothing_out(spark):
    documents = [*made_up(random.Random(1), 100)]
    full = np.full(1 << SLOT_BITS, 7, dtype=np.uint8)
    frame = spark.createDataFrame([(text, "en") for text, _ in documents], "text STRING, lang STRING")
    got = ph.counted(frame, [2, 3, 4], 0, full).selectExpr("octet_length(phrase) / 8 size", "n").groupBy("size").agg(F.count("*"), F.sum("n"))
    want = {size: Counter() for size in (2, 3, 4)}
    for text, _ in documents:
        for piece in re.split(r"[.,;:!?\n-\r]", text.translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            for size, found in want.items():
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    assert {int(r[0]): tuple(r[1:]) for r in got.collect()} == {size: (len(found), found.total()) for size, found in want.items()}


def test_scores_of_large_counts_are_exact(spark):
    a, apart = 8_000_000_000_000_000_001, 9_000_000_000_000_000_001
    row = spark.range(1).select(ph.ratio(F.lit(a), F.lit(apart)).alias("s")).first()
    assert row.s == 2_000_000 * a // apart


def test_nothing_to_count(spark):
    schema = "text STRING, lang STRING"
    assert ph.phrases(spark.createDataFrame([], schema)).count() == 0
    assert ph.phrases(spark.createDataFrame([(None, None), ("one", "en")], schema)).count() == 0
