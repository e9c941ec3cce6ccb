"""Publishing to a named target, from tables and from raw files of every kind."""

from __future__ import annotations

import bz2
import gzip
import json
import os

import pytest
from conftest import lines_df
from graphdocs.plans.documents import build_documents
from graphdocs.sources.sinks import bulk_lines, write_bulk

LABEL = "<http://www.w3.org/2000/01/rdf-schema#label>"
REDIRECT = "<http://dbpedia.org/ontology/wikiPageRedirects>"
LINES = ["# header", *[f'<http://dbpedia.org/resource/E{i}> {LABEL} "a \\"b\\"   {i}"@en .' for i in range(6)]]
FEED = [f"<http://dbpedia.org/resource/E1> {REDIRECT} <http://dbpedia.org/resource/E2> ."]


def rows(df):
    return sorted(map(repr, df.collect()))


def test_bulk_lines_parse_back(spark, scratch):
    documents = build_documents(lines_df(spark, LINES), None)
    write_bulk(bulk_lines(documents), os.path.join(scratch, "bulk"))
    text = [r.value for r in spark.read.option("lineSep", "\n").text(os.path.join(scratch, "bulk")).collect()]
    want = {r.uri: r.asDict() for r in documents.collect()}
    actions = [json.loads(x)["index"] for x in text[::2]]
    assert {a["_id"]: json.loads(d) for a, d in zip(actions, text[1::2], strict=True)} == want
    assert {a["_index"] for a in actions} == {"entities"}
