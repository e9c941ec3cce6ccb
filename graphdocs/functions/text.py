"""Text helpers that Spark has no built-in for: Unicode NFKC and N-Triples escape decoding.

Both are Arrow-batched pandas UDFs (vectorised transfer, one Python call per
batch); everything around them stays in native expressions.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from graphdocs.functions.grammar import UNICODE_SPACE

# Ship these helpers to Python workers by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# One escape of an N-Triples literal: a single-character escape, \uXXXX or \UXXXXXXXX.
_ESCAPE = re.compile(r"\\(?:([tbnrf\"'\\])|u([0-9A-Fa-f]{4})|U([0-9A-Fa-f]{8}))")
# The characters of the single-character escapes.
_SIMPLE = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f", '"': '"', "'": "'", "\\": "\\"}


def _unescape_one(match: re.Match) -> str:
    simple, short, long = match.groups()
    if simple is not None:
        return _SIMPLE[simple]
    code = int(short or long, 16)
    if code > 0x10FFFF or 0xD800 <= code <= 0xDFFF:
        return match.group(0)
    return chr(code)


def unescape_text(text: str | None) -> str | None:
    """Decode the escapes of a literal's text, left to right; unknown or invalid ones stay as written."""
    if text is None or "\\" not in text:
        return text
    return _ESCAPE.sub(_unescape_one, text)


@pandas_udf(StringType())
def _unescape_batch(texts: pd.Series) -> pd.Series:
    return texts.map(unescape_text)


def decode_literal(text: Column) -> Column:
    """Literal text with N-Triples escapes decoded; only texts with a backslash are sent to Python."""
    return F.coalesce(_unescape_batch(F.when(text.contains("\\"), text)), text)


@pandas_udf(StringType())
def _nfkc_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else (t if t.isascii() else unicodedata.normalize("NFKC", t)))


# NFKC is deterministic, but a deterministic UDF gets copied into every filter
# that reads its alias, and Spark then runs the Python batch once per copy.
# Marked nondeterministic, it runs once per row in the projection.
_nfkc_once = _nfkc_batch.asNondeterministic()


def nfkc(text: Column) -> Column:
    """Unicode NFKC normal form."""
    return _nfkc_once(text)


def lookup_norm(text: Column) -> Column:
    """The lookup norm: NFKC, full lower case, '_' to space, white-space runs to one space, trimmed."""
    lowered = F.replace(F.lower(nfkc(text)), F.lit("_"), F.lit(" "))
    spaced = F.regexp_replace(lowered, UNICODE_SPACE + "+", " ")
    return F.regexp_replace(spaced, r"\A | \z", "")
