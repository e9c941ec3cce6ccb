"""Entity-name rules: names by which an entity can be looked up, derived from its IRI.

Each rule is a native column expression (``regexp_replace``, ``url_decode``,
``lower``), so deriving names costs no Python and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphdocs.functions.grammar import UNICODE_SPACE
from graphdocs.vocabulary import RESOURCE_NAMESPACE

# A '%' that does not start a two-digit hex escape; it is kept as a literal '%'.
STRAY_PERCENT = r"%(?![0-9A-Fa-f]{2})"

# Characters collapsed to one space by normalize_spacing: space, '_', no-break
# space, left-to-right and right-to-left marks, line separator, the three
# embedding/pop marks U+202A-U+202C and the ideographic space.
SEPARATOR = r"[ _\xA0\x{200E}\x{200F}\x{2028}\x{202A}-\x{202C}\x{3000}]"

_EDGE_SPACE = r"\A" + UNICODE_SPACE + r"+|" + UNICODE_SPACE + r"+\z"


def local_name(uri: Column, namespace: str = RESOURCE_NAMESPACE) -> Column:
    """Delete every occurrence of the namespace, wherever it stands."""
    return F.replace(uri, F.lit(namespace), F.lit(""))


def decode_name(name: Column) -> Column:
    """Percent-decode once as UTF-8, '+' to space, keeping stray '%' signs as they are."""
    return F.url_decode(F.regexp_replace(name, STRAY_PERCENT, "%25"))


def trim_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def collapse_space(text: Column) -> Column:
    """Turn every run of Unicode white space into one space and trim both ends."""
    return trim_space(F.regexp_replace(text, UNICODE_SPACE + "+", " "))


def normalize_spacing(name: Column) -> Column:
    """Collapse separator runs to one space, then trim Unicode white space; inner tabs stay."""
    return trim_space(F.regexp_replace(name, SEPARATOR + "+", " "))


def split_words(name: Column) -> Column:
    """Break camel case: a space before each run of ASCII capitals, then before each capitalised word."""
    spaced = F.regexp_replace(F.regexp_replace(name, "([A-Z]+)", " $1"), "([A-Z][a-z]+)", " $1")
    return collapse_space(spaced)


def surface_forms(uri: Column, namespace: str = RESOURCE_NAMESPACE) -> Column:
    """Distinct decoded, space-cleaned and camel-split names of an IRI, each also lower-cased (1 to 6)."""
    decoded = decode_name(local_name(uri, namespace))
    cleaned = normalize_spacing(decoded)
    split = split_words(cleaned)
    return F.array_distinct(
        F.array(decoded, cleaned, split, F.lower(decoded), F.lower(cleaned), F.lower(split))
    )
