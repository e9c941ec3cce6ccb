"""Related entities and predicate sets, on made-up rows with answers worked out in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from graphdocs.operators import related, schema


def most_similar(documents, most):
    rows = set()
    for uri, (_, own) in documents.items():
        others = [
            (-len(own & theirs) / len(own | theirs), -popular, other)
            for other, (popular, theirs) in documents.items() if other != uri and own & theirs
        ]
        rows |= {(uri, rank, other, -score) for rank, (score, _, other) in enumerate(sorted(others)[:most], 1)}
    return rows


@pytest.mark.parametrize("crowd, wide", [(8, 64), (200, 64), (8, 3), (200, 3)])
def test_related_entities_equal_a_comparison_of_all_pairs(spark, crowd, wide):
    pick = random.Random(5)
    common, rare = "ABCDE", [f"r{i}" for i in range(40)]
    documents = {
        f"u{i:03d}": (pick.choice([0, 0, 3, 7]), {*pick.sample(common, pick.randrange(5)), *pick.sample(rare, pick.choice([0, 0, 1, 2]))})
        for i in range(220)
    }
    documents |= {f"copy{i:02d}": (i % 3, {"A", "B", "C", "D", "E"}) for i in range(25)}
    documents |= {"alone": (1, {"only here"}), "bare": (9, set())}
    rows = [(uri, [str(popular), "n/a"], [*own, *own, None]) for uri, (popular, own) in documents.items()]
    frame = spark.createDataFrame(rows, "uri STRING, ref_count ARRAY<STRING>, category ARRAY<STRING>")
    got = related.related_entities(frame, most=4, crowd=crowd, wide=wide).collect()
    assert len(got) == len({(r.uri, r.rank) for r in got})
    assert {tuple(r) for r in got} == most_similar(documents, 4)


def shuffled_bytes(spark):
    """Size of the session's shuffle files."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).length() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_"))


def test_an_entity_in_every_category_is_not_copied_to_all_its_partners(spark):
    names = [f"{i * 7919 % 100_003}-{i * 104_729 % 1_000_003}" for i in range(3000)]
    rows = [(f"u{i:04d}", ["1"], [name, names[i - 1]]) for i, name in enumerate(names)] + [("hub", ["9"], names)]
    frame = spark.createDataFrame(rows, "uri STRING, ref_count ARRAY<STRING>, category ARRAY<STRING>")
    before = shuffled_bytes(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large for it
    try:
        got = related.related_entities(frame).where("uri = 'u0007'").collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled_bytes(spark) - before < 10_000_000
    assert {(r.rank, r.related_uri, r.score) for r in got} == {(1, "u0006", 1 / 3), (2, "u0008", 1 / 3), (3, "hub", 2 / 3000)}


def test_predicate_sets_equal_a_plain_grouping(spark):
    pick = random.Random(3)
    triples = {(f"s{pick.randrange(60)}", pick.choice("pppqqrstu"), str(pick.randrange(9))) for _ in range(260)}
    held = defaultdict(Counter)
    for subject, predicate, _ in triples:
        held[subject][predicate] += 1
    want = set()
    for own in {frozenset(counts) for counts in held.values()}:
        same = [counts for counts in held.values() if counts.keys() == own]
        statements = tuple(sum(counts[p] for counts in same) for p in sorted(own))
        want.add((tuple(sorted(own)), len(same), statements, sum(own <= counts.keys() for counts in held.values())))
    got = schema.characteristic_sets(spark.createDataFrame([*triples], "subj STRING, pred STRING, obj STRING")).collect()
    assert len(got) == len(want)
    assert {(tuple(r.predicates), r.subjects, tuple(r.statements), r.covered_subjects) for r in got} == want
