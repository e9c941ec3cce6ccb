"""Near duplicates, shard assignment, frequent queries and daily hit rates against brute-force versions.

Descriptions, query logs and sizes here are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from graphdocs.operators import learning, lookup, sketches


def description_docs():
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    docs = []
    for g in range(12):
        text = [rng.choice(vocab) for _ in range(80)]
        docs.append((f"u:{g:02d}:orig", [" ".join(text)]))
        near = list(text)
        near[rng.randrange(80)] = "changed"                   # one edit: high similarity
        docs.append((f"u:{g:02d}:near", [" ".join(near)]))
        far = list(text)
        for i in rng.sample(range(80), 20):                    # twenty edits: well below the bound
            far[i] = f"x{i}"
        docs.append((f"u:{g:02d}:far", [" ".join(far)]))
    boiler = " ".join(vocab[:30])
    docs += [(f"u:copy{i}", [boiler]) for i in range(4)]       # identical copies
    docs.append(("u:split", [" ".join(vocab[:15]), " ".join(vocab[15:30])]))  # two texts, no run across them
    docs.append(("u:short", ["too few words"]))
    docs.append(("u:none", []))
    docs.append(("u:Upper", [boiler.upper().replace(" ", "   ")]))  # same words, other case and spacing
    return docs


def shingles(texts):
    out = set()
    for t in texts:
        words = t.lower().split()
        out |= {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
    return out


def test_near_duplicates_against_all_pairs(spark):
    docs = description_docs()
    df = spark.createDataFrame(docs, "uri STRING, description ARRAY<STRING>")
    got = {(r.uri_a, r.uri_b): r.similarity for r in learning.near_duplicates(df).collect()}

    sets = {u: shingles(t) for u, t in docs if shingles(t)}
    truth = {}
    uris = sorted(sets)
    for i, a in enumerate(uris):
        for b in uris[i + 1:]:
            truth[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    for pair, sim in got.items():
        assert pair[0] < pair[1]
        assert sim == pytest.approx(truth[pair])
        assert truth[pair] >= 0.7
    strong = [p for p, s in truth.items() if s >= 0.8]
    assert len(strong) >= 20
    assert sum(p in got for p in strong) >= 0.9 * len(strong)
    copies = sorted(["u:copy0", "u:copy1", "u:copy2", "u:copy3", "u:Upper"])
    assert all((a, b) in got for i, a in enumerate(copies) for b in copies[i + 1:])
    assert not any("u:short" in p or "u:none" in p for p in got)


def test_assign_shards_balances_and_isolates_large_documents(spark):
    rows = [(f"u:{i:03d}", "x" * (10 + (i * 37) % 90)) for i in range(200)] + [("u:hub", "y" * 20_000)]
    df = spark.createDataFrame(rows, "uri STRING, body STRING")
    shards = 4
    got = sketches.assign_shards(df, shards).collect()
    assert sorted(r.uri for r in got) == sorted(u for u, _ in rows)
    sizes = {r.uri: r.bytes for r in got}
    per = {}
    for r in got:
        per.setdefault(r.shard, []).append(r)
    assert sorted(per) == list(range(shards))
    assert [r.uri for r in per[shards - 1]] == ["u:hub"]
    share = (sum(sizes.values()) - sizes["u:hub"]) / (shards - 1)
    biggest = max(b for u, b in sizes.items() if u != "u:hub")
    assert all(abs(sum(m.bytes for m in per[s]) - share) <= 2 * biggest for s in range(shards - 1))


def test_top_queries(spark):
    # 10 000 made-up lookups: three frequent queries, a long tail asked once each
    texts = ["Paris"] * 40 + ["  paris "] * 10 + ["Berlin"] * 20 + ["Rome_City"] * 8 + ["rare"] * 5
    texts += [f"tail{i}" for i in range(10_000 - len(texts) - 3)] + [None, "", "   "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "lookup_id BIGINT, query_text STRING")
    got = {r.query_norm: r.lookups_estimate for r in sketches.top_queries(df).collect()}
    total = sum(1 for t in texts if t and t.strip())
    assert total == 9997
    assert got == {"paris": 50, "berlin": 20, "rome city": 8}
    assert sketches.top_queries(df.limit(0)).count() == 0


def test_top_queries_of_a_log_larger_than_the_summary(spark):
    rows = spark.range(400_000).selectExpr("id AS lookup_id", "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 2500 = 1 THEN 'seldom' ELSE concat('q', id) END AS query_text")
    got = {r.query_norm: r.lookups_estimate for r in sketches.top_queries(rows).collect()}
    assert got.keys() == {"often"} and abs(got["often"] - 800) <= 40


def test_lookup_hit_rate_by_utc_day(spark):
    t0 = datetime(2024, 3, 1, 23, 30)
    logs = [
        (1, t0, "Paris", "u:paris"),                      # hit, clicked the answer
        (2, t0 + timedelta(hours=1), "Paris", "u:other"),  # next UTC day, hit, clicked elsewhere
        (3, t0 + timedelta(hours=1), "nowhere", None),     # no hit
        (4, t0, "paris", None),                            # hit, no click
    ]
    lookups = spark.createDataFrame(
        [(i, ts, q, c, None) for i, ts, q, c in logs],
        "lookup_id BIGINT, asked_at TIMESTAMP, query_text STRING, clicked_uri STRING, max_hits INT",
    )
    docs = spark.createDataFrame(
        [("u:paris", ["Paris"], ["5"])], "uri STRING, surface_form_keyword ARRAY<STRING>, ref_count ARRAY<STRING>"
    )
    answers = lookup.mention_lookup(lookups, lookup.keyword_index(docs))
    got = {str(r.day): (r.lookups, r.with_hit, r.clicked, r.clicked_in_answer, r.hit_rate)
           for r in lookup.lookup_hit_rate(lookups, answers).collect()}
    assert got == {"2024-03-01": (2, 2, 1, 1, 1.0), "2024-03-02": (2, 1, 1, 0, 0.5)}
