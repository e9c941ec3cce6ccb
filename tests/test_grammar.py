"""Statement grammars on hand-written lines, strict and loose."""

from __future__ import annotations

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from graphdocs.operators.documents import drop_unmapped
from graphdocs.operators.statements import parse_lines, parse_triples, parse_triples_loose, with_strict_parse

# (line, loose obj or None for no match, strict obj or None for no parse)
CASES = [
    ("<s> <p> <o> .", "o", "o"),
    ('<s> <p> "Oslo"@en .', "Oslo", "Oslo"),
    ('<s> <p> "Oslo".', "Oslo", "Oslo"),
    ('<s> <p> "a \\"b\\" c"@en .', 'a \\"b\\" c', 'a \\"b\\" c'),
    ("<s> <p> <o> . # note", "o", "o"),
    ('<s> <p> "42"^^<t> .', '42"^^<t', "42"),
    ('<s> <p> "Colour"@en-GB .', None, "Colour"),
    ('<s> <p> ""@en .', None, ""),
    (" <s> <p> <o> .", None, "o"),
    ("<s>\t<p>\t<o> .", None, "o"),
    ("<s>  <p> <o> .", None, "o"),
    ('<s> <p> "a b" .', None, "a b"),
    ("<s> <p> <o> <g> .", "o> <g", None),
    ('<s> <p> "o> .', "o", None),
    ("_:b <p> <o> .", None, None),
    ("<s> <p> _:b .", None, None),
    ("<s> <p> 42 .", None, None),
    ("@prefix x: <y> .", None, None),
    ("", None, None),
    ("<s> <p> <o> . ", "o", None),
]


@pytest.mark.parametrize("line,loose,strict", CASES)
def test_statement_cases(spark, line, loose, strict):
    df = lines_df(spark, [line])
    got_strict = parse_triples(df).collect()
    if strict is None:
        assert got_strict == []
    else:
        assert [r["obj"] for r in got_strict] == [strict]
    got_loose = parse_triples_loose(df).collect()
    assert [r["obj"] for r in got_loose] == [loose if loose is not None else ""]


def test_strict_exposes_tag_and_datatype(spark):
    df = lines_df(spark, ['<s> <p> "x"@pt-BR .', '<s> <p> "7"^^<http://t> .', "<s> <p> <o> ."])
    rows = {r["obj"]: r for r in parse_triples(df).collect()}
    assert rows["x"]["lang"] == "pt-BR" and rows["x"]["datatype"] is None and rows["x"]["literal"]
    assert rows["7"]["datatype"] == "http://t" and rows["7"]["lang"] is None
    assert rows["o"]["literal"] is False and rows["o"]["lang"] is None


def test_comment_and_duplicates_dropped(spark):
    df = lines_df(spark, ["# c <s> <p> <o> .", "<s> <p> <o> .", "<s> <p> <o> .", "<s>  <p> <o> ."])
    assert sorted(r["value"] for r in parse_triples(df).collect()) == ["<s>  <p> <o> .", "<s> <p> <o> ."]


def test_long_literal_does_not_overflow(spark):
    body = "ab\\\"c " * 54_000  # about 320,000 characters with escapes
    line = f'<s> <p> "{body}"@en .'
    row = with_strict_parse(lines_df(spark, [line])).first()
    assert row["parsed"] and row["obj"] == body


def test_value_starting_with_marker_is_not_a_statement(spark):
    df = lines_df(spark, ["\u0000s>p>o>>>x"])
    assert parse_triples(df).collect() == []


def test_the_pattern_runs_once_and_the_vocabulary_filters_before_the_shuffle(spark):
    triples = drop_unmapped(parse_triples(lines_df(spark, ["<s> <p> <o> ."])))
    plan = triples.where(F.col("subj") != "x")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
    assert plan.index("Aggregate") < plan.index("rdf-schema#label") < plan.index("regexp_replace")


@pytest.mark.parametrize("syntax", ["strict", "loose"])
def test_lines_are_filtered_before_the_shuffle_and_compared_after_it(spark, capsys, syntax):
    wanted, other = (f"<http://e/{s}> <http://e/{s}Of> <http://e/c> ." for s in ("wanted", "other"))
    lines = spark.createDataFrame([(wanted,), (other,), (wanted,), ("# a note",)], "value STRING")
    found = parse_lines(lines, syntax).where("pred = 'http://e/wantedOf'")
    assert [r.value for r in found.collect()] == [wanted]
    found.explain()
    before = capsys.readouterr().out.rpartition("Exchange")[2]
    assert "HashAggregate" not in before and "http://e/wantedOf" in before
