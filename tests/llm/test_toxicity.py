"""The toxicity classifier on made-up texts, held-out accuracy on labelled documents, and odd rows."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphdocs.llm.toxicity import Training, predictions, subwords, train

INSULTS = ("blockhead", "dunderhead", "nitwit")  # made-up abuse for the test
PLAIN = "river stone walks under heavy morning clouds while seven small boats carry bread and paper home".split()


def made_up(rows=600):
    pick = random.Random(3)
    documents, labels = [], []
    for i in range(rows):
        words = pick.choices(PLAIN, k=40)
        toxic = i % 4 == 0
        if toxic:
            words[pick.randrange(40)] = pick.choice(INSULTS) + pick.choice(["", "s", "ed"])
        documents.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    return documents, labels


def test_misspelt_insults_are_found(spark):
    documents, labels = made_up()
    extra = [(9001, " ".join(PLAIN + ["blokheads"]), "x"), (9002, " ".join(PLAIN), "x"), (9003, None, None), (9004, "", ""), (9004, "", ""), (9005, "bread " * 200_000, "")]
    docs = spark.createDataFrame(documents + extra, "doc_id BIGINT, text STRING, toxic STRING")
    labs = spark.createDataFrame(labels + [(9002, None), (None, 1)], "doc_id BIGINT, toxic INT")
    got = predictions(docs, labs).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(documents) + len(extra)
    assert all(by_id[i].predicted == toxic for i, toxic in labels)
    assert [by_id[i].predicted for i in (9001, 9002, 9003, 9004, 9005)] == [1, 0, 0, 0, 0]


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id BIGINT, text STRING")
    for rows, score in ([], 0.0), ([(1, 0)], 0.0):
        labels = spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")
        assert [round(r.score, 3) for r in predictions(docs, labels).collect()] == [score, score]
    assert predictions(docs.limit(0), labels).count() == 0


def test_every_word_has_a_bucket():
    buckets, starts = subwords(["a", "to", "word", "übermut"])
    assert len(starts) == 4 and starts[0] == 0 and (starts[1:] > starts[:-1]).all() and starts[-1] < len(buckets)


def test_held_out_accuracy(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    labels = read("labels")
    right = predictions(read("documents"), labels).where("held_out").join(labels, "doc_id")
    accuracy, recall = right.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.avg(F.when(F.col("toxic") == 1, F.col("predicted")))).first()
    assert accuracy > 0.95 and recall > 0.8, (accuracy, recall)
    assert accuracy == pytest.approx(1, abs=0.05)


def test_training_reads_texts_one_by_one_in_little_memory():
    pick = random.Random(4)
    toxic = np.array([i % 2 for i in range(1000)])
    words = [[f"{'pq'[side]}{'xyz'[i % 3]}word{i}" for i in range(800)] for side in (0, 1)]
    tracemalloc.start()
    try:
        model = train((pick.sample(words[side], 400) for side in toxic), toxic, 0.5, Training(steps=2))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.weights.any()
    assert peak < 100 * 1000 * 400  # bytes for each word of a text; all dimensions at once would take twice as many
