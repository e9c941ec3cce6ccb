"""Graph jobs checked against plain-Python versions on small hand-built graphs.

The graphs include chains, forks, cycles, self-links, dangling targets and
isolated pairs, so every branch of the iterative jobs runs.
"""

from __future__ import annotations

import numpy as np
import pytest

from graphdocs.operators import graph
from graphdocs.vocabulary import OWL_CLASS, OWL_THING, RDF_TYPE, SUBCLASS_OF, WIKI_LINK_PREDICATE

EDGES = [
    ("a", "b"), ("b", "c"), ("c", "d"),           # chain ending at d (not an alias)
    ("x", "y"), ("y", "x"), ("z", "x"),           # two-cycle and a tail into it
    ("m", "n"), ("m", "o"), ("n", "p"),           # fork: m follows its smallest target n
    ("s", "s"),                                   # self-redirect
    ("q", "r"),                                   # single hop
]


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "alias STRING, target STRING")


def brute_chains(pairs):
    nxt = {}
    for a, t in pairs:
        nxt[a] = min(t, nxt.get(a, t))
    out = {}
    for start in nxt:
        seen, cur, hops = {start}, nxt[start], 1
        while cur in nxt:
            if cur in seen:
                cur, hops = None, None
                break
            seen.add(cur)
            cur, hops = nxt[cur], hops + 1
        out[start] = (cur, hops, cur is None)
    return out


def test_resolve_chains_matches_walk(spark):
    got = {r.alias: (r.final_target, r.hops, r.cycle) for r in graph.resolve_chains(edges_df(spark, EDGES)).collect()}
    assert got == brute_chains(EDGES)


def test_resolve_chains_long_chain(spark):
    pairs = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(100)]
    got = {r.alias: (r.final_target, r.hops, r.cycle) for r in graph.resolve_chains(edges_df(spark, pairs)).collect()}
    assert got == brute_chains(pairs)
    assert got["n000"] == ("n100", 100, False)


def brute_components(pairs):
    parent = {}

    def find(v):
        parent.setdefault(v, v)
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: (min(members), len(members)) for members in groups.values() for v in members}


def test_clusters_match_union_find(spark):
    pairs = EDGES + [("k9", "k1"), ("k5", "k9"), ("k2", "k5")]
    got = {r.iri: (r.cluster, r.size) for r in graph.redirect_clusters(edges_df(spark, pairs)).collect()}
    assert got == brute_components(pairs)


def test_a_long_chain_is_one_cluster(spark):
    pairs = [(f"n{(i * 7) % 501:03d}", f"n{((i + 1) * 7) % 501:03d}") for i in range(500)] + [("hub", f"h{i}") for i in range(50)]
    got = {r.iri: (r.cluster, r.size) for r in graph.redirect_clusters(edges_df(spark, pairs)).collect()}
    assert got == brute_components(pairs)
    assert got["n000"] == ("n000", 501)


def test_deep_classes_have_every_ancestor(spark):
    chain = [f"C{i:03d}" for i in range(300)] + [OWL_THING]
    rows = [(a, SUBCLASS_OF, b) for a, b in zip(chain, chain[1:])] + [(c, RDF_TYPE, OWL_CLASS) for c in chain[:-1]]
    df = spark.createDataFrame(rows, "subj STRING, pred STRING, obj STRING")
    got = {r["class"]: (r.depth, r.ancestors) for r in graph.class_depths(df).collect()}
    assert got == {c: (300 - i, 300 - i) for i, c in enumerate(chain[:-1])}


def brute_closure(pairs):
    succ = {}
    for a, b in pairs:
        succ.setdefault(a, set()).add(b)
    out = set()
    for start in succ:
        stack, seen = list(succ[start]), set()
        while stack:
            v = stack.pop()
            if v in seen:
                continue
            seen.add(v)
            stack.extend(succ.get(v, ()))
        out |= {(start, v) for v in seen}
    return out


def test_transitive_closure_with_cycle(spark):
    pairs = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "B"), ("E", "C"), ("F", "G")]
    df = spark.createDataFrame(pairs, "sub STRING, sup STRING")
    got = {(r.sub, r.sup) for r in graph.transitive_closure(df).collect()}
    assert got == brute_closure(pairs)


def test_class_depths_breadth_first(spark):
    sub = [("P", OWL_THING), ("Q", "P"), ("R", "Q"), ("R", OWL_THING), ("S", "R"), ("U", "V")]
    declared = ["P", "Q", "R", "S", "U", "W"]
    rows = [(s, SUBCLASS_OF, o) for s, o in sub] + [(c, RDF_TYPE, OWL_CLASS) for c in declared]
    df = spark.createDataFrame(rows, "subj STRING, pred STRING, obj STRING")
    got = {r["class"]: (r.depth, r.ancestors, list(r.parents)) for r in graph.class_depths(df).collect()}

    depth = {OWL_THING: 0}
    frontier, level = {OWL_THING}, 0
    while frontier:
        level += 1
        frontier = {s for s, o in sub if o in frontier and s not in depth}
        depth.update({s: level for s in frontier})
    closure = brute_closure(sub)
    want = {
        c: (depth.get(c), sum(1 for s, o in closure if s == c and o != c), sorted({o for s, o in sub if s == c}))
        for c in declared
    }
    assert got == want
    assert got["R"][0] == 1 and got["S"][0] == 2 and got["U"][0] is None


def link_triples(spark, pairs):
    rows = [(s, WIKI_LINK_PREDICATE, o, False) for s, o in pairs]
    # a literal-valued link is not an edge
    rows.append(("a", WIKI_LINK_PREDICATE, "some text", True))
    return spark.createDataFrame(rows, "subj STRING, pred STRING, obj STRING, literal BOOLEAN")


LINKS = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("d", "d"), ("e", "f"), ("a", "b")]


def test_pagerank_matches_power_iteration(spark):
    got = {r.uri: (r.rank, r.outdegree) for r in graph.pagerank(link_triples(spark, LINKS), tolerance=1e-10).collect()}
    edges = sorted({(s, o) for s, o in LINKS if s != o})
    nodes = sorted({v for e in edges for v in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - 0.85) / n + 0.85 * rank[out == 0].sum() / n)
        for s, o in edges:
            new[idx[o]] += 0.85 * rank[idx[s]] / out[idx[s]]
        rank = new
    assert set(got) == set(nodes)
    for v in nodes:
        assert got[v][1] == out[idx[v]]
        assert got[v][0] == pytest.approx(rank[idx[v]], rel=1e-6)
    assert sum(r for r, _ in got.values()) == pytest.approx(1.0, rel=1e-6)


def test_inlink_counts(spark):
    dump = link_triples(spark, LINKS)
    got = {r.uri: (r.inlinks, r.links) for r in graph.inlink_counts(dump).collect()}
    want = {}
    for o in {o for _, o in LINKS}:
        want[o] = (len({s for s, t in LINKS if t == o}), sum(1 for _, t in LINKS if t == o))
    assert got == want


def test_canonical_triples_follow_aliases(spark):
    redirect = "http://dbpedia.org/ontology/wikiPageRedirects"
    rows = [
        ("a1", "p", "x", False, None, None), ("e1", "p", "x", False, None, None), ("e1", "p", "a1", False, None, None),
        ("e1", "p", "a1", True, "en", None), ("c1", "p", "a2", False, None, None), ("a1", redirect, "e1", False, None, None),
        ("a1", "p", "x", False, None, None),
    ]
    triples = spark.createDataFrame(rows, "subj STRING, pred STRING, obj STRING, literal BOOLEAN, lang STRING, datatype STRING")
    chains = spark.createDataFrame([("a1", "e1"), ("a2", "e1"), ("c1", None)], "alias STRING, final_target STRING")
    got = sorted(map(tuple, graph.canonical_triples(triples, chains).select("subj", "obj", "object_is_iri", "lang", "statements").collect()), key=repr)
    assert got == [("c1", "e1", True, None, 1), ("e1", "a1", False, "en", 1), ("e1", "e1", True, None, 1), ("e1", "x", True, None, 2)]


def test_link_distances_equal_a_plain_search(spark):
    pairs = [*LINKS, *((f"n{i}", f"n{i + 1}") for i in range(7)), ("a", "n5"), ("n5", "n0")]
    landmarks = ["a", "n0", "a", "not linked"]
    want = set()
    for landmark in set(landmarks):
        found, edge = {landmark: 0}, [landmark]
        while edge:
            page = edge.pop(0)
            for target in (t for s, t in pairs if s == page and t not in found):
                found[target] = found[page] + 1
                edge.append(target)
        want |= {(landmark, page, distance) for page, distance in found.items()}
    got = graph.link_distances(link_triples(spark, pairs), landmarks).select("landmark", "uri", "distance").collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
