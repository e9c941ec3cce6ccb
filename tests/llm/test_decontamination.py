"""Contaminated documents against a search for every window, on made-up texts of few words."""

import hashlib
import random
import re

from graphdocs.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item_id))
    sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), sha, bool(hit)


def check(spark, documents, items):
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id BIGINT, text STRING, item_id STRING")
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id BIGINT, text STRING, words STRING")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in contamination(docs, bench).collect())
    assert got == sorted((i, *expected(t, items)) for i, t in documents)
    return got


def test_every_shared_window_is_hit(spark):
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "é", "ΣΑΣ", "σας", "Straße", "1"]
    items = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([12, 25, 60])))) for i in range(12)]
    items += [(20, "one two Three"), (21, "lone"), (22, ""), (23, None), (24, "to " * 30), (5, items[5][1]), (25, items[3][1])]
    documents = [(100, None), (101, ""), (102, "one, two. three"), (103, "LONE"), (104, "to " * 500), (105, "One two é three"), (105, "One two é three")]
    for i in range(60):
        words = pick.choices(vocabulary, k=pick.choice([5, 80, 300]))
        for _ in range(pick.randrange(4)):
            source = (items[pick.randrange(12)][1]).split()
            a = pick.randrange(len(source))
            at = pick.randrange(len(words) + 1)
            words[at:at] = source[a:a + pick.choice([6, 9, 10, 11, 40])]
        documents.append((i, pick.choice([" ", ", ", "\n"]).join(words).replace("w1", "W1")))
    got = check(spark, documents, items)
    assert 10 < sum(r[-1] for r in got) < len(got) - 10


def test_long_items_only_and_empty_tables(spark):
    text = " ".join(map(str, range(100, 130)))
    check(spark, [(1, text), (2, text[:39]), (3, text[:35])], [(7, text)])
    check(spark, [(1, text)], [])
    check(spark, [], [(7, text)])
