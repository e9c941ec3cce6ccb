"""Line grammars of an N-Triples dump, as native Spark column expressions.

Two grammars are offered:

* ``strict`` (the default): one statement per line; subject and predicate are
  IRIs, the object an IRI or a literal with an optional language tag or
  datatype; white space (space, tab, CR, LF, VT, FF) may surround the terms; a
  trailing ``# comment`` is allowed.  Blank nodes, quads and unquoted values do
  not parse.  Escapes inside literals are kept as written.
* ``loose``: the pattern of the original job, kept for parity.  It matches from
  the start of the line, greedily, so typed literals keep a tail such as
  ``42"^^<t`` and quads leak their graph term into the object.

Both are Java regular expressions evaluated inside whole-stage code generation;
no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict statement pattern.  Groups: 1 subject, 2 predicate, 3 IRI object,
# 4 literal text, 5 language tag, 6 datatype.  The literal body uses possessive
# quantifiers: a repeated alternation overflows the JVM stack on literals of a
# few hundred thousand characters, the possessive form does not.  (?s) lets an
# escape or a trailing comment hold any character; \z (not $) refuses a final
# line terminator after the dot.
STRICT_STATEMENT = (
    r"(?s)^\s*<([^>\s]+)>\s*<([^>\s]+)>\s*"
    r'(?:<([^>\s]+)>|"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
    r"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^>\s]+)>)?)"
    r"\s*\.\s*(?:#.*)?\z"
)

# The original job's pattern, for parity mode.
LOOSE_STATEMENT = r'^<(\S+)> <(\S+)> ["<](.+)[">](@\w+)?\s*\.'

# The strict parse runs the pattern once per line: a match is rewritten to a
# marker followed by the groups joined by '>', which no IRI, tag or datatype
# can contain; the literal text, which may hold '>', goes last.
_MARK = "\u0000"
_REWRITE = _MARK + "$1>$2>$3>$5>$6>$4"


def strict_match(value: Column) -> Column:
    """The line rewritten to its groups, or as it was if it is no statement."""
    return F.regexp_replace(value, F.lit(STRICT_STATEMENT), F.lit(_REWRITE))


def strict_parts(value: Column, match: Column) -> Column:
    """The groups of a rewritten line; null if it is no statement, as one that starts with the marker itself."""
    return F.when(match.startswith(_MARK) & ~value.startswith(_MARK), F.split(F.substring(match, 2, 2147483647), ">", 6))


def strict_columns(parts: Column) -> list[Column]:
    """``parsed, subj, pred, obj, lang, datatype, literal`` from the groups of a line, which are null if it did not parse.

    ``literal`` tells a literal object from an IRI object (an empty literal
    ``""`` is a literal with empty text).
    """
    literal = parts.getItem(2) == F.lit("")
    return [
        parts.isNotNull().alias("parsed"),
        parts.getItem(0).alias("subj"),
        parts.getItem(1).alias("pred"),
        F.when(literal, parts.getItem(5)).otherwise(parts.getItem(2)).alias("obj"),
        F.nullif(parts.getItem(3), F.lit("")).alias("lang"),
        F.nullif(parts.getItem(4), F.lit("")).alias("datatype"),
        literal.alias("literal"),
    ]


def is_strict_statement(value: Column) -> Column:
    """True when the line parses under the strict grammar."""
    return value.rlike(STRICT_STATEMENT)


def loose_parts(value: Column) -> Column:
    """Struct ``(subj, pred, obj)`` under the loose pattern; empty strings when it does not match."""
    return F.struct(
        F.regexp_extract(value, LOOSE_STATEMENT, 1).alias("subj"),
        F.regexp_extract(value, LOOSE_STATEMENT, 2).alias("pred"),
        F.regexp_extract(value, LOOSE_STATEMENT, 3).alias("obj"),
    )


def is_comment(value: Column) -> Column:
    """A comment line has '#' as its very first character."""
    return value.startswith("#")


# White space as Python's str.isspace defines it, which the name rules and the
# lookup norm use: wider than Java's \s or Spark's trim.
UNICODE_SPACE = (
    r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def is_blank(value: Column) -> Column:
    """True for an empty value or one made only of the grammar's white space."""
    return value.rlike(r"\A\s*\z")
