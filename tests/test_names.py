"""Entity-name rules against worked cases and the Python definitions they follow."""

from __future__ import annotations

import json

import pytest
from conftest import lines_df
from hypothesis import strategies as st
from pyspark.sql import functions as F

from graphdocs.functions import names

CASES = json.loads(
    r"""{
  "F3": {"__a___b_": "a b", "___": "", "a\tb": "a\tb", "a_\t_b": "a \t b", "\ta_": "a",
         "a ‎b": "a b", "a ": "a", "a​b": "a​b"},
  "F4": {"CamelCase123": "Camel Case123", "CamelCaseXYZ": "Camel Case XYZ", "XYZ": "XYZ",
         "XMLParser": "XML Parser", "iPhone": "i Phone", "R2D2": "R2 D2", "DVDs": "DV Ds",
         "Jean-Paul": "Jean- Paul", "U.S.A.": "U. S. A.", "caféÉclair": "caféÉclair", "": ""},
  "F5": {
    "http://dbpedia.org/resource/Caf%C3%A9": ["Café", "café"],
    "http://dbpedia.org/resource/C++": ["C", "C  ", "c", "c  "],
    "http://dbpedia.org/resource/C%2B%2B": ["C++", "c++"],
    "http://dbpedia.org/resource/100%_Pure": ["100% Pure", "100% pure", "100%_Pure", "100%_pure"],
    "http://dbpedia.org/resource/Paris_(Texas)": ["Paris ( Texas)", "Paris (Texas)", "Paris_(Texas)",
                                                  "paris ( texas)", "paris (texas)", "paris_(texas)"],
    "http://dbpedia.org/resource/": [""],
    "http://example.org/Foo": ["http://example.org/ Foo", "http://example.org/ foo",
                               "http://example.org/Foo", "http://example.org/foo"]
  }
}"""
)


def _apply(spark, fn, values):
    df = lines_df(spark, values)
    return [r[0] for r in df.select(fn(F.col("value"))).collect()]


def test_normalize_spacing(spark):
    inputs = list(CASES["F3"])
    assert _apply(spark, names.normalize_spacing, inputs) == [CASES["F3"][k] for k in inputs]


def test_split_words(spark):
    inputs = list(CASES["F4"])
    assert _apply(spark, names.split_words, inputs) == [CASES["F4"][k] for k in inputs]


def test_surface_forms(spark):
    inputs = list(CASES["F5"])
    got = _apply(spark, names.surface_forms, inputs)
    assert [sorted(g) for g in got] == [sorted(CASES["F5"][k]) for k in inputs]


def test_local_name_every_occurrence(spark):
    ns = "http://dbpedia.org/resource/"
    got = _apply(spark, names.local_name, [ns + "A" + ns + "B", "http://DBpedia.org/resource/X"])
    assert got == ["AB", "http://DBpedia.org/resource/X"]


def test_decode_name_keeps_stray_percent(spark):
    got = _apply(spark, names.decode_name, ["100%_x", "a+b%2Bc", "%e9t%C3%A9", "50%"])
    assert got == ["100%_x", "a b+c", "�té", "50%"]


_ALPHABET = st.sampled_from(list("aZ_ \t-xYQ  　‎ %+9é"))
