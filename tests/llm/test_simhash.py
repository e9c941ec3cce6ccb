"""SimHash groups against a comparison of all pairs, and the promise that anchors cover."""

import random

import numpy as np
import pytest
import xxhash

from graphdocs.llm import simhash


def plain_fingerprint(text):
    words = []
    for word in (text or "").translate({i: i + 32 for i in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" "):
        words += [word] if word else []
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_documents_match_all_pairs(spark):
    pick = random.Random(1)
    words = [f"word{i}" for i in range(300)]
    rows = [(100, None), (101, ""), (102, " \n "), (103, "One"), (104, "one"), (105, "one two"), (106, "é x Y z z z z z z")]
    for base in range(12):
        text = pick.choices(words, k=600)
        for copy in range(5):
            edited = list(text)
            for _ in range(copy):
                edited[pick.randrange(600)] = pick.choice(words)
            rows.append((base * 5 + copy, " ".join(edited)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id BIGINT, text STRING, bits STRING")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    groups = plain_groups(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i, _ in rows}
    assert len(set(groups.values())) < len(rows) - 10


@pytest.mark.parametrize("block", [2000, 7])
def test_close_fingerprints_are_linked(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    pick = random.Random(2)
    bits = set()
    while len(bits) < 400:
        x = pick.getrandbits(64)
        bits.add(x)
        for _ in range(pick.choice([0, 3, 30])):
            for _ in range(pick.randint(1, 3)):
                x ^= 1 << pick.randrange(64)
            bits.add(x)
    prints = dict(enumerate(sorted(bits)))
    frame = spark.createDataFrame([(i, int(np.uint64(b).astype(np.int64))) for i, b in prints.items()], "node BIGINT, bits BIGINT")
    found = simhash.connected_components(simhash.links(simhash.blocks(simhash.at_anchors(frame))), "a", "b")
    groups = plain_groups(prints)
    assert {r.node: r.component for r in found.collect()} == {i: g for i, g in groups.items() if list(groups.values()).count(g) > 1}


def test_anchor_sizes_are_not_broadcast(spark):
    frame = spark.createDataFrame([(1, 7), (2, 6)], "node BIGINT, bits BIGINT")
    plan = simhash.blocks(simhash.at_anchors(frame))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_single_group(spark):
    frame = spark.createDataFrame([(i, 7 ^ i, 3, 0, 0) for i in range(4)], "node BIGINT, bits BIGINT, anchor BIGINT, one BIGINT, two BIGINT")
    assert simhash.links(frame).count() == 3


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0
