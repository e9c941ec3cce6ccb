"""Reports over documents and redirects, on small made-up rows with answers worked out in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest

from graphdocs.functions.text import decode_literal
from graphdocs.operators import graph, lookup, reports
from graphdocs.vocabulary import DOCUMENT_DDL, LIST_FIELDS

LABEL = "http://www.w3.org/2000/01/rdf-schema#label"
REDIRECT = "http://dbpedia.org/ontology/wikiPageRedirects"


@pytest.fixture(scope="module")
def documents():
    pick = random.Random(2)
    counts = ["12", "+7", "-3", "n/a", "1,234", " 12", "7.0", "", "99999999999999999999", "0"]
    rows = []
    for i in range(130):
        row = {f: [pick.choice("abc") for _ in range(pick.choice([0, 0, 1, 4]))] for f in LIST_FIELDS}
        row["ref_count"] = pick.choices(counts, k=pick.randrange(3))
        rows.append({"uri": f"u{i:03d}"} | row)
    return [*rows, {"uri": "only"} | {f: ["x"] if f in ("redirect", "surface_form_keyword") else [] for f in LIST_FIELDS}]


@pytest.fixture(scope="module")
def frame(spark, documents):
    return spark.createDataFrame([tuple(d.values()) for d in documents], DOCUMENT_DDL).cache()


def test_field_stats(frame, documents):
    want = {(f, sum(bool(d[f]) for d in documents), sum(len(d[f]) for d in documents)) for f in LIST_FIELDS}
    assert {tuple(r) for r in reports.document_field_stats(frame).collect()} == want | {("*", len(documents), 0)}


def test_missing_fields(frame, documents):
    other = [f for f in LIST_FIELDS if f != "surface_form_keyword"]
    want = {
        d["uri"]: (sorted(f for f in other if not d[f]), not any(d[f] for f in other if f != "redirect"))
        for d in documents if not (d["description"] and d["type"] and d["category"])
    }
    assert {r.uri: (r.missing, r.only_redirect) for r in reports.entities_missing_fields(frame).collect()} == want


def test_repeated_descriptions(frame, documents):
    want = {(d["uri"], text, n) for d in documents for text, n in Counter(d["description"]).items() if n > 1}
    assert {tuple(r) for r in reports.repeated_descriptions(frame).collect()} == want


def test_hubs_and_popularity(frame, documents):
    hubs = sorted(documents, key=lambda d: (-len(d["redirect"]), d["uri"]))[:100]
    want = [(i, d["uri"], len(d["redirect"]), sum(len(d[f]) for f in LIST_FIELDS)) for i, d in enumerate(hubs, 1)]
    assert sorted(map(tuple, reports.hub_entities(frame).collect())) == want
    value = {"12": 12, "+7": 7, "-3": -3, "0": 0}
    popular = {d["uri"]: max([value[c] for c in d["ref_count"] if c in value], default=0) for d in documents}
    ranked = sorted(popular, key=lambda u: (-popular[u], u))
    assert {tuple(r) for r in reports.ref_count_ranking(frame).collect()} == {(u, popular[u], i) for i, u in enumerate(ranked, 1)}


def test_redirect_reports(spark):
    def triples(rows):
        return spark.createDataFrame(rows, "subj STRING, pred STRING, obj STRING")

    dump = triples([("a", REDIRECT, "b"), ("b", LABEL, "B"), ("c", REDIRECT, "gone"), ("x", LABEL, "X"), ("x", LABEL, "Y"), ("x", "other", "z")])
    feed = triples([("a", REDIRECT, "b"), ("x", REDIRECT, "a"), ("d", REDIRECT, "lost")])
    edges = graph.redirect_edges(dump, feed)
    dangling = {tuple(r) for r in graph.dangling_redirects(edges, dump).collect()}
    assert dangling == {("c", "gone", "data"), ("d", "lost", "feed")}
    assert {tuple(r) for r in graph.feed_data_overlap(edges, feed).collect()} == {
        ("a", "b", True, True, True), ("c", "gone", True, False, False), ("x", "a", False, True, True), ("d", "lost", False, True, True)
    }
    aliases = feed.select(feed.subj.alias("alias")).distinct()
    assert [(r.alias, r.facts, len(r.fields)) for r in graph.alias_collisions(aliases, dump).collect()] == [("x", 2, 1)]
    attached = {r.uri: (r.aliases, r.alias_count) for r in graph.attach_aliases(graph.resolve_chains(edges)).collect()}
    assert attached == {"b": (["a", "x"], 2), "gone": (["c"], 1), "lost": (["d"], 1)}


def test_searches_without_a_hit(spark):
    keywords = spark.createDataFrame([("paris", "u", 1)], "keyword STRING, uri STRING, popularity BIGINT")
    day = [datetime(2024, 1, d) for d in range(1, 6)]
    rows = [("Paris", "s", day[0]), ("Rome", "s", day[3]), (" rome ", None, day[1]), ("rome", "s", day[2]), ("", "s", day[4]), (None, "s", day[4])]
    lookups = spark.createDataFrame(rows, "query_text STRING, session_key STRING, asked_at TIMESTAMP")
    assert [tuple(r) for r in lookup.zero_hit_queries(lookups, keywords).collect()] == [("rome", 3, 1, day[1], day[3])]


def test_decoded_literals(spark):
    cases = {
        r"a\tb\n\"c\" \'d\' \\n": "a\tb\n\"c\" 'd' \\n", r"é\U0001F600": "é😀", r"\q \u12 \UFFFFFFFF": r"\q \u12 \UFFFFFFFF", "plain ": "plain ", "": "",
    }
    frame = spark.createDataFrame([(k,) for k in cases], "v STRING")
    assert {r[0]: r[1] for r in frame.select("v", decode_literal(frame.v)).collect()} == cases


def test_labels_per_language(spark):
    rows = [("a", LABEL, "A", True, "en"), ("a", LABEL, "", True, "EN"), ("b", LABEL, "B", True, None), ("b", LABEL, "iri", False, None), ("c", "other", "C", True, "en")]
    triples = spark.createDataFrame(rows, "subj STRING, pred STRING, obj STRING, literal BOOLEAN, lang STRING")
    assert {tuple(r) for r in reports.label_language_coverage(triples).collect()} == {("en", 1, 2, 1), ("", 1, 1, 0)}


def test_template_shares(frame, documents):
    users = Counter(t for d in documents for t in set(d["template"]))
    assert {tuple(r) for r in reports.template_usage(frame).collect()} == {(t, n, n / len(documents)) for t, n in users.items()}
