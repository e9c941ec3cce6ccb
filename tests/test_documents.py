"""The document build: golden graph, redirect feeds, parity modes, model comparison, properties."""

from __future__ import annotations

import os

import duckdb
import pytest
from conftest import lines_df

from graphdocs.operators.redirects import InvalidRedirectFeed, validate_redirects
from graphdocs.plans.documents import build_documents

R = "http://dbpedia.org/resource/"
P = {
    "label": "http://www.w3.org/2000/01/rdf-schema#label",
    "abstract": "http://dbpedia.org/ontology/abstract",
    "comment": "http://www.w3.org/2000/01/rdf-schema#comment",
    "type": "http://www.w3.org/1999/02/22-rdf-syntax-ns#type",
    "refCount": "http://dbpedia.org/property/refCount",
    "wikiPageRedirects": "http://dbpedia.org/ontology/wikiPageRedirects",
    "subject": "http://purl.org/dc/terms/subject",
    "wikiPageUsesTemplate": "http://dbpedia.org/property/wikiPageUsesTemplate",
}


def expand(text):
    out = []
    for line in text.strip().splitlines():
        for short, iri in P.items():
            line = line.replace(f"<{short}>", f"<{iri}>")
        out.append(line.replace("<R:", "<" + R))
    return out


GOLDEN = expand(
    """
# header
<R:New_York_City> <label> "New York City"@en .
<R:New_York_City> <label> "Nueva York"@es .
<R:New_York_City> <abstract> "A city."@en .
<R:New_York_City> <comment> "A city."@en .
<R:New_York_City> <type> <R:City> .
<R:New_York_City> <type> <R:City> .
<R:New_York_City> <refCount> "42" .
<R:NYC> <wikiPageRedirects> <R:New_York_City> .
<R:NYC> <label> "NYC"@en .
<R:GameBox_2> <subject> <R:Category:Consoles> .
<R:GameBox_2> <wikiPageUsesTemplate> <R:Template:Infobox> .
<R:Orphan> <http://example.org/p> "x" .
broken line
"""
)


def build(spark, data, feed=None, **kw):
    feed_df = lines_df(spark, feed) if feed is not None else None
    return {r["uri"]: r.asDict() for r in build_documents(lines_df(spark, data), feed_df, **kw).collect()}


def test_golden_without_feed(spark):
    docs = build(spark, GOLDEN)
    assert set(docs) == {R + "New_York_City", R + "NYC", R + "GameBox_2"}
    nyc = docs[R + "New_York_City"]
    assert nyc["surface_form_keyword"] == sorted(
        ["New York City", "New_York_City", "Nueva York", "new york city", "new_york_city"]
    )
    assert nyc["description"] == ["A city.", "A city."]
    assert nyc["type"] == [R + "City"]
    assert nyc["ref_count"] == ["42"] and nyc["redirect"] == [R + "NYC"]
    assert docs[R + "NYC"]["surface_form_keyword"] == ["NYC", "nyc"]
    assert docs[R + "NYC"]["type"] == []
    box = docs[R + "GameBox_2"]
    assert box["surface_form_keyword"] == sorted(
        ["Game Box 2", "GameBox 2", "GameBox_2", "game box 2", "gamebox 2", "gamebox_2"]
    )
    assert box["category"] == [R + "Category:Consoles"] and box["template"] == [R + "Template:Infobox"]


def test_feed_alias_loses_document_and_redirect(spark):
    feed = expand("<R:NYC> <wikiPageRedirects> <R:New_York_City> .")
    docs = build(spark, GOLDEN, feed)
    assert set(docs) == {R + "New_York_City", R + "GameBox_2"}
    assert docs[R + "New_York_City"]["redirect"] == []


@pytest.mark.parametrize(
    "feed",
    [
        ["<http://a> <http://b> <http://c> ."],
        ["<http://a> <http://dbpedia.org/ontology/wikiPageRedirects> <http://c> .", "broken"],
        [],
        ["# only a comment"],
    ],
)
def test_invalid_feed_fails_naming_offenders(spark, feed):
    with pytest.raises(InvalidRedirectFeed) as err:
        validate_redirects(lines_df(spark, feed))
    if feed and feed[0].startswith("<http://a> <http://b>"):
        assert "http://b" in str(err.value)


def test_blank_feed_lines_are_ignored(spark):
    feed = ["<http://a> <http://dbpedia.org/ontology/wikiPageRedirects> <http://c> .", "", "  "]
    report = validate_redirects(lines_df(spark, feed)).collect()
    assert [(r["pred"], r["lines"], r["valid"]) for r in report] == [
        ("http://dbpedia.org/ontology/wikiPageRedirects", 1, True)
    ]


def test_observed_fields_parity(spark):
    data = [l for l in GOLDEN if "GameBox_2" in l]
    docs = build_documents(lines_df(spark, data), None, syntax="loose", fields="observed")
    assert docs.columns == ["uri", "surface_form_keyword", "category", "template"]
    row = docs.collect()[0]
    assert row["surface_form_keyword"] == sorted(
        ["Game Box 2", "GameBox 2", "GameBox_2", "game box 2", "gamebox 2", "gamebox_2"]
    )
