"""Batch lookups checked against brute-force answers over small made-up documents and query logs.

The documents include ties in popularity, missing and non-numeric reference
counts, keywords in mixed case with underscores, and an empty keyword list;
the log includes null, blank and padded queries and missing ``max_hits``.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from graphdocs.operators import lookup
from graphdocs.operators.mentions import mentions

DOCS = [
    ("u:paris", ["Paris", "Paris_France"], ["900"]),
    ("u:paris2", ["paris"], ["900"]),            # ties u:paris on popularity
    ("u:parish", ["Parish"], ["40"]),
    ("u:pairs", ["Pairs"], ["12", "x7"]),        # one numeric count and one not
    ("u:paras", ["Paras"], None),                # no count: popularity 0
    ("u:par", ["Par"], ["5"]),
    ("u:pa", ["Pa"], ["99999999999999999999"]),   # too large for BIGINT: popularity 0
    ("u:empty", [], ["3"]),
    ("u:none", None, ["3"]),
]

LOOKUPS = [
    (1, "paris", None),
    (2, "  PARIS  ", 1),
    (3, "Paris_France", 3),
    (4, "pari", 10),      # one deletion from paris, pairs is a transposition (two edits)
    (5, "par", 10),       # too short for fuzzy matching: exact only
    (6, "parisx", 10),
    (7, None, 5),
    (8, "   ", 5),
    (9, "unknown", 5),
    (10, "paras", 0),
]


def docs_df(spark):
    return spark.createDataFrame(DOCS, "uri STRING, surface_form_keyword ARRAY<STRING>, ref_count ARRAY<STRING>")


def lookups_df(spark):
    return spark.createDataFrame(LOOKUPS, "lookup_id BIGINT, query_text STRING, max_hits INT")


def norm(text):
    return " ".join(text.lower().replace("_", " ").split()) if text is not None else None


def popularity(counts):
    values = [int(c) for c in counts or [] if c.lstrip("+-").isdigit() and -(2**63) <= int(c) < 2**63]
    return max(values) if values else 0


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute(distance_ok):
    pop = {u: popularity(c) for u, _, c in DOCS}
    out = set()
    for lid, text, hits in LOOKUPS:
        q = norm(text)
        if not q:
            continue
        best = {}
        for uri, kws, _ in DOCS:
            for kw in kws or []:
                d = distance_ok(q, norm(kw))
                if d is not None:
                    best[uri] = min(d, best.get(uri, d))
        ranked = sorted(best, key=lambda u: (best[u], -pop[u], u))
        limit = 5 if hits is None else hits
        out |= {(lid, i + 1, u, best[u]) for i, u in enumerate(ranked[:limit])}
    return out


def test_mention_lookup_matches_brute_force(spark):
    got = {(r.lookup_id, r.rank, r.uri, 0) for r in lookup.mention_lookup(lookups_df(spark), lookup.keyword_index(docs_df(spark))).collect()}
    assert got == brute(lambda q, k: 0 if q == k else None)
    assert (2, 1, "u:paris", 0) in got and not any(r[0] == 2 and r[1] > 1 for r in got)


def test_fuzzy_lookup_matches_brute_force(spark):
    def within_one(q, k):
        if q == k:
            return 0
        if len(q) >= lookup.FUZZY_MIN_LENGTH and levenshtein(q, k) <= 1:
            return 1
        return None

    got = {
        (r.lookup_id, r.rank, r.uri, r.distance)
        for r in lookup.fuzzy_mention_lookup(lookups_df(spark), lookup.keyword_index(docs_df(spark))).collect()
    }
    assert got == brute(within_one)
    assert {u for lid, _, u, _ in got if lid == 5} == {"u:par"}


def test_autocomplete_prefixes_match_brute_force(spark):
    got = {(r.prefix, r.rank, r.uri) for r in lookup.autocomplete_prefixes(lookup.keyword_index(docs_df(spark))).collect()}
    pop = {u: popularity(c) for u, _, c in DOCS}
    holders = {}
    for uri, kws, _ in DOCS:
        for kw in kws or []:
            k = norm(kw)
            for i in range(1, min(len(k), lookup.PREFIX_LENGTH) + 1):
                holders.setdefault(k[:i], set()).add(uri)
    want = set()
    for prefix, uris in holders.items():
        ranked = sorted(uris, key=lambda u: (-pop[u], u))[: lookup.PREFIX_HITS]
        want |= {(prefix, i + 1, u) for i, u in enumerate(ranked)}
    assert got == want


def test_ambiguous_surface_forms_lists_every_holder(spark):
    got = {r.form: (r.entities, list(r.uris)) for r in lookup.ambiguous_surface_forms(lookup.keyword_index(docs_df(spark))).collect()}
    assert got == {"paris": (2, ["u:paris", "u:paris2"])}


def test_reformulations_match_a_walk_over_each_session(spark):
    pick = random.Random(3)
    start = datetime(2024, 5, 1)
    clicks = [None, None, "u:paris", "u:par", "u:gone"]
    rows = [(i, pick.choice([None, "a", "b", "c"]), start + timedelta(minutes=pick.randrange(40)), pick.choice(["Paris", "paris ", "par", "", None, "pa"]), pick.choice(clicks)) for i in range(90)]
    keywords = lookup.keyword_index(docs_df(spark))
    frame = spark.createDataFrame(rows, "lookup_id BIGINT, session_key STRING, asked_at TIMESTAMP, query_text STRING, clicked_uri STRING")
    got = {(r.query_norm, r.uri): (r.reformulations, r.sessions, r.known) for r in lookup.query_reformulations(frame, keywords).collect()}
    norm, known, want = lambda q: (q or "").strip().lower(), {(r.keyword, r.uri) for r in keywords.collect()}, {}
    for session in "abc":
        asked = sorted((r for r in rows if r[1] == session), key=lambda r: (r[2], r[0]))
        for k, row in enumerate(asked):
            answer = next((r for r in asked[k + 1:] if r[4]), None)
            if row[4] is None and norm(row[3]) and answer and norm(answer[3]) != norm(row[3]):
                want.setdefault((norm(row[3]), answer[4]), []).append(session)
    assert got == {pair: (len(s), len(set(s)), pair in known) for pair, s in want.items()}


def test_mentions_match_a_plain_reading(spark):
    pick = random.Random(5)
    words = ["new", "york", "city", "of", "the", "hall"]
    names = {(" ".join(pick.choices(words, k=pick.choice([1, 2, 2, 3, 4, 9]))), f"u{i}", pick.randrange(3)) for i in range(25)}
    texts = [(i, " ".join(pick.choices([*words, "x"], k=pick.randrange(1, 60)))) for i in range(40)]
    texts += [(50, " New_York  CITY "), (51, None), (52, ""), (None, "york"), (53, " ".join(max(names)[0].split() * 300))]
    best = {}
    for name, uri, count in names:
        best[name] = min(best.get(name, (1, "")), (-count, uri))
    want = set()
    for i, text in texts:
        parts, at = (text or "").lower().replace("_", " ").split(), 0
        while i is not None and at < len(parts):
            length = next((n for n in range(9, 0, -1) if at + n <= len(parts) and " ".join(parts[at:at + n]) in best), 0)
            if length:
                name = " ".join(parts[at:at + length])
                want.add((i, at + 1, name, best[name][1]))
            at += length or 1
    keywords = spark.createDataFrame([*names], "keyword STRING, uri STRING, popularity BIGINT")
    got = mentions(spark.createDataFrame(texts, "text_id INT, text STRING"), keywords).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_prefix_lookup_equals_the_best_entities_of_each_prefix(spark):
    table = lookup.autocomplete_prefixes(lookup.keyword_index(docs_df(spark)))
    got = [tuple(r) for r in lookup.prefix_lookup(lookups_df(spark), table).collect()]
    pop, want = {u: popularity(c) for u, _, c in DOCS}, set()
    for number, text, hits in LOOKUPS:
        if asked := norm(text):
            fits = {u for u, names, _ in DOCS if any(norm(k).startswith(asked[:lookup.PREFIX_LENGTH]) for k in names or [])}
            ranked = sorted(fits, key=lambda u: (-pop[u], u))[: min(5 if hits is None else hits, lookup.PREFIX_HITS)]
            want |= {(number, i, u) for i, u in enumerate(ranked, 1)}
    assert len(got) == len(want) and set(got) == want
