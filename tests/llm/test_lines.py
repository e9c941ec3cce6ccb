"""Line deduplication against a comparison of all pairs of lines, on made-up texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from graphdocs.llm.lines import line_words, placed_lines, shared_words, texts_once, without_repeated_lines, word_levels
from graphdocs.plans.tables import stored


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def expected(documents):
    lines = [(i, at, line.strip(" ").lower().split(" ")) for i, text in documents for at, line in enumerate((text or "").split("\n")) if line.strip(" ")]
    lines.sort(key=lambda x: x[:2])
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            x, y = lines[a][2], lines[b][2]
            if group[a] != group[b] and (x == y or min(len(x), len(y)) >= 0.8 * max(len(x), len(y)) and edits(x, y) <= 0.2 * max(len(x), len(y)) + 1e-9):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    gone = {lines[k][:2] for k in range(len(lines)) if group[k] != k}
    return {i: None if text is None else "\n".join(line for at, line in enumerate(text.split("\n")) if (i, at) not in gone) for i, text in documents}


def test_near_copies_of_lines_are_kept_once(spark):
    pick = random.Random(8)
    vocabulary = [f"w{i}" for i in range(500)]
    templates = [pick.choices(vocabulary, k=k) for k in (90, 120, 150, 200)]
    documents = []
    for i in range(60):
        lines = []
        for _ in range(3):
            line = list(pick.choice(templates))
            for _ in range(pick.choice([0, 1, 1])):
                line[pick.randrange(len(line))] = pick.choice(vocabulary)
            lines.append(" ".join(line))
        lines += [" ".join(pick.choices(vocabulary, k=30)), pick.choice(["All rights reserved.", " all rights RESERVED. ", "", "  "])]
        pick.shuffle(lines)
        documents.append((i, "\n".join(lines)))
    documents += [(100, None), (101, ""), (102, "\n\n"), (103, "é\né"), (104, "x " * 100_000)]
    frame = spark.createDataFrame([(i, t, "k") for i, t in documents], "doc_id BIGINT, text STRING, line STRING")
    got = without_repeated_lines(frame)
    assert got.columns[:3] == frame.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    want = expected([d for d in documents if d[0] < 104]) | {104: "x " * 100_000}
    assert texts == want


def edited(pick, line, vocabulary, evenly):
    """The line with a fifth of its words replaced, removed or added to."""
    line, many = list(line), len(line) // 5
    places = [(k + 1) * len(line) // (many + 1) for k in range(many)] if evenly else pick.sample(range(len(line)), many)
    for at in sorted(places, reverse=True):
        line[at : at + 1] = pick.choice([[pick.choice(vocabulary)]] * 3 + [[], [line[at], pick.choice(vocabulary)]])
    return line


def test_lines_with_a_fifth_of_their_words_changed_are_found(spark):
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdefgh", k=pick.randrange(1, 9))) for _ in range(300)]
    documents = []
    for i, n in enumerate([*range(4, 24), *range(24, 61, 3)]):
        line = pick.choices(vocabulary, k=n)
        documents += [(3 * i, " ".join(line)), (3 * i + 1, " ".join(edited(pick, line, vocabulary, True))), (3 * i + 2, " ".join(edited(pick, line, vocabulary, False)))]
    want = expected(documents)
    assert sum(text == "" for text in want.values()) > len(documents) / 2
    got = without_repeated_lines(spark.createDataFrame(documents, "doc_id BIGINT, text STRING"))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_similar_lines_share_a_word(spark):
    pick = random.Random(6)
    vocabulary = [f"w{i}" for i in range(2000)]
    rows, pairs = [], []
    for i in range(3000):
        a = pick.choices(vocabulary, k=pick.randrange(4, 61))
        b = edited(pick, a, vocabulary, i % 2 == 0)
        if a != b and edits(a, b) <= 0.2 * max(len(a), len(b)) + 1e-9:
            pairs.append(i)
            rows += [(" ".join(a),), (" ".join(b),)]
    texts = spark.createDataFrame(rows, "text STRING")
    words = {}
    for r in line_words(texts.select("text"), word_levels(texts)).withColumnRenamed("line", "id").collect():
        words.setdefault(r.id, set()).add(r.word)
    ids = [r[0] for r in texts.selectExpr("xxhash64(text)").collect()]
    assert len(pairs) > 2000
    assert [k for k in range(len(pairs)) if not words[ids[2 * k]] & words[ids[2 * k + 1]]] == []


def test_lines_with_the_same_words_in_another_order_seldom_meet(spark):
    pick = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = spark.createDataFrame([(" ".join(pick.sample(vocabulary, 30)),) for _ in range(400)], "text STRING")
    held = [r.held for r in shared_words(line_words(texts, word_levels(texts))).collect()]
    assert sum(h - 1 for h in held) / 2 < 400 * 399 / 2 / 50


def test_copies_of_a_template_are_linked_in_a_crowd(spark):
    pick = random.Random(9)
    vocabulary = [f"w{i}" for i in range(400)]
    template = pick.choices(vocabulary, k=40)
    documents = [(i, " ".join(edited(pick, template, [*vocabulary, str(i)], False)[: 40 - i % 3])) for i in range(150)]
    documents += [(200 + i, " ".join(pick.choices(vocabulary, k=20))) for i in range(40)]
    got = without_repeated_lines(spark.createDataFrame(documents, "doc_id BIGINT, text STRING"))
    assert {r.doc_id: r.text for r in got.collect()} == expected(documents)


def test_columns_with_names_of_the_counts(spark):
    rows = [(1, "a b", 7, "x", 8, 9, "k"), (2, "a b\nc", 7, "x", 8, 9, "k")]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, dropped INT, _lines STRING, n_lines INT, n_dropped INT, `a.b` STRING")
    got = without_repeated_lines(frame)
    assert got.columns == frame.columns
    assert sorted(map(tuple, got.collect())) == [(1, "a b", 7, "x", 1, 0, "k"), (2, "c", 7, "x", 2, 1, "k")]
    plain = without_repeated_lines(frame, counts=False)
    assert sorted(map(tuple, plain.collect())) == [rows[0], (2, "c", *rows[1][2:])]


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0


def test_texts_with_many_repeated_lines_stay_where_they_are(spark, monkeypatch, capsys):
    pick = random.Random(10)
    vocabulary = [f"w{i}" for i in range(60)]
    lines = [" ".join(pick.choices(vocabulary, k=12)) for _ in range(12)]
    lines += [" ".join(edited(pick, line.split(" "), vocabulary, False)) for line in lines[:6]]
    documents = [(i, "\n".join([lines[0], *pick.choices(lines, k=4)])) for i in range(40)]
    frame = spark.createDataFrame(documents, "doc_id BIGINT, text STRING")
    monkeypatch.setattr("graphdocs.llm.lines.BROADCAST_ENTRIES", 1)
    places = placed_lines(frame).groupBy("line").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("held"))
    texts = texts_once(frame, stored(places.select("line", "first.*", "held"), "places"))
    texts.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    left = Counter(r.text for r in texts.collect())
    assert left[lines[0]] == 1 and set(left) == {line for _, text in documents for line in text.split("\n")}
    assert {r.doc_id: r.text for r in without_repeated_lines(frame).collect()} == expected(documents)
