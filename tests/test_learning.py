"""Type prediction against its quality bar on given tables, and on made-up documents with odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from graphdocs.operators.learning import type_prediction
from graphdocs.plans import jobs
from graphdocs.plans.tables import stored
from graphdocs.vocabulary import DOCUMENT_DDL, OWL_THING


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_types_beat_the_most_frequent_one(spark, data_root, size):
    documents = stored(jobs.entity_documents(spark, os.path.join(data_root, size)), "documents")
    label = F.array_min(F.filter("type", lambda t: t != OWL_THING))
    held = F.pmod(F.xxhash64("uri"), F.lit(5)) == 0
    known = documents.select("uri", label.alias("label"), held.alias("held")).where("label IS NOT NULL")
    most = known.where("NOT held").groupBy("label").count().orderBy(F.desc("count"), F.desc("label")).first().label
    judged = known.where("held").join(type_prediction(documents), "uri")
    right, usual, low, high = judged.agg(
        F.avg((F.col("label") == F.col("predicted_type")).cast("int")), F.avg((F.col("label") == most).cast("int")), F.min("confidence"), F.max("confidence")
    ).first()
    assert right >= usual + 0.05
    assert 0 <= low <= high <= 1


def document(spark, uri, kind, words):
    return (uri, words, [], [], kind, [], [], [])


def test_words_of_a_name_tell_its_type(spark):
    rows = [document(spark, f"u{i}", ["River"] if i % 2 else ["Town"], [f"x{i} {'river' if i % 2 else 'town'}"]) for i in range(200)]
    rows += [document(spark, "a", [], ["A River"]), document(spark, "b", [OWL_THING], []), document(spark, "c", [], ["town x"])]
    got = {r.uri: r.predicted_type for r in type_prediction(spark.createDataFrame(rows, DOCUMENT_DDL)).collect()}
    assert got["a"] == "River" and got["c"] == "Town"
    assert type_prediction(spark.createDataFrame(rows[-3:], DOCUMENT_DDL)).count() == 0
