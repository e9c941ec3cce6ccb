"""From delivered lines to triples: drop comments, deduplicate raw lines, parse.

All functions take a DataFrame with a ``value: STRING`` column (the line text)
and return a DataFrame; extra columns of the input are kept where the output is
still one row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdocs.functions.grammar import (
    is_blank,
    is_comment,
    is_strict_statement,
    loose_parts,
    strict_columns,
    strict_match,
    strict_parts,
)
from graphdocs.functions.once import with_once

TRIPLE_COLUMNS = ("subj", "pred", "obj", "lang", "datatype")


def drop_comments(lines: DataFrame) -> DataFrame:
    """Remove lines whose very first character is '#'; blank lines and trailing '# note' stay."""
    return lines.where(~is_comment(F.col("value")))


def dedupe_statements(lines: DataFrame) -> DataFrame:
    """One row per distinct raw value, compared as exact strings, with its number of copies.

    The count is combined map-side before the shuffle on the line text, so
    repeated lines cost one shuffled row per task.
    """
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("copies"))


def distinct_statement_lines(lines: DataFrame) -> DataFrame:
    """Comments dropped, then one row per distinct value (the input of every parse)."""
    return drop_comments(lines).select("value").distinct()


def with_strict_parse(lines: DataFrame) -> DataFrame:
    """Add the strict parse of ``value`` as columns ``parsed, subj, pred, obj, lang, datatype, literal``.

    The pattern runs once for each line, whichever columns and filters follow.
    """
    matched = with_once(lines, "_match", strict_match(F.col("value")))
    split = with_once(matched, "_parts", strict_parts(F.col("value"), F.col("_match")))
    return split.select(*lines.columns, *strict_columns(F.col("_parts")))


def parsed_once(parsed: DataFrame) -> DataFrame:
    """One row per distinct line of parsed lines.

    Few lines have copies, so to look for them in each part of the dump before the
    shuffle would hold nearly all of the part in memory.  After it, each task has a bounded share.
    """
    return parsed.repartition("value").distinct()


def parse_triples(lines: DataFrame) -> DataFrame:
    """Distinct non-comment lines that parse strictly, as ``value, subj, pred, obj, lang, datatype, literal``.

    Lines are parsed before they are deduplicated, so filters that follow on
    ``pred`` or ``subj`` leave only the statements a job needs to be shuffled.
    """
    parsed = with_strict_parse(drop_comments(lines).select("value"))
    return parsed_once(parsed.where(F.col("parsed")).drop("parsed"))


def parse_triples_loose(lines: DataFrame) -> DataFrame:
    """Distinct non-comment lines matched with the loose pattern; empty strings on no match, row kept."""
    parsed = with_once(drop_comments(lines).select("value"), "_t", loose_parts(F.col("value")))
    return parsed_once(parsed.select("value", "_t.*"))


def parse_lines(lines: DataFrame, syntax: str = "strict") -> DataFrame:
    """Triples of the distinct statement lines under either grammar.

    ``strict`` keeps only parsing lines; ``loose`` keeps every line with empty
    strings where the pattern fails, as the original job did.
    """
    if syntax == "strict":
        return parse_triples(lines)
    if syntax == "loose":
        return parse_triples_loose(lines)
    raise ValueError(f"unknown syntax {syntax!r}; use 'strict' or 'loose'")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``: 'comment', 'blank', 'statement' (strict parse) or 'rejected', one per row."""
    value = F.col("value")
    kind = (
        F.when(is_comment(value), "comment")
        .when(is_blank(value), "blank")
        .when(is_strict_statement(value), "statement")
        .otherwise("rejected")
    )
    return lines.withColumn("kind", kind)


def quarantine_bad_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered rows into (rejected, accepted).

    Rejected rows are neither comments, blank, nor strict statements; each
    repeated row is kept.  Accepted rows are everything else, to be passed on
    to the build.  Both keep the input columns unchanged.
    """
    classified = classify_lines(lines)
    columns = lines.columns
    rejected = classified.where(F.col("kind") == "rejected").select(*columns)
    accepted = classified.where(F.col("kind") != "rejected").select(*columns)
    return rejected, accepted


def line_reject_report(lines: DataFrame) -> DataFrame:
    """Per ``file_name``: rows, comments, blanks, parsed, rejected and distinct values.

    One aggregation over the classified rows; the distinct count is exact and
    shuffles on (file_name, value) once.
    """
    classified = classify_lines(lines)

    def count_kind(kind: str) -> F.Column:
        return F.count(F.when(F.col("kind") == kind, 1))

    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        count_kind("comment").alias("comments"),
        count_kind("blank").alias("blanks"),
        count_kind("statement").alias("parsed"),
        count_kind("rejected").alias("rejected"),
    )
    distinct_values = (
        lines.select("file_name", "value").distinct().groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    return per_file.join(distinct_values, "file_name").select(
        "file_name", "rows", "comments", "blanks", "parsed", "rejected", "distinct_values"
    )


def syntax_mode_diff(lines: DataFrame) -> DataFrame:
    """Distinct non-comment values where the strict and the loose grammar disagree.

    ``strict_obj`` is null when the strict parse fails; ``loose_obj`` is '' when
    the loose pattern fails.  Values failing both are not listed.
    """
    both = with_once(with_strict_parse(distinct_statement_lines(lines)), "_l", loose_parts(F.col("value")))
    loose_ok = F.col("_l.subj") != ""
    differs = (
        (F.col("parsed") & ~loose_ok)
        | (~F.col("parsed") & loose_ok)
        | (
            F.col("parsed") & loose_ok
            & ~(
                (F.col("subj") == F.col("_l.subj"))
                & (F.col("pred") == F.col("_l.pred"))
                & (F.col("obj") == F.col("_l.obj"))
            )
        )
    )
    return both.where(differs).select(
        "value", F.col("obj").alias("strict_obj"), F.col("_l.obj").alias("loose_obj")
    )
