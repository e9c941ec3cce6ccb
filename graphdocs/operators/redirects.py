"""The redirect feed: load, validate, reduce to aliases, and remove aliases from the data.

The feed is a second dump holding only ``wikiPageRedirects`` statements.  Its
subjects (aliases) are removed from the data as subjects before any other
step, and redirect facts are then keyed by their target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdocs.functions.grammar import is_blank
from graphdocs.operators.statements import distinct_statement_lines, parse_triples, with_strict_parse
from graphdocs.vocabulary import REDIRECT, REDIRECT_PREDICATE


class InvalidRedirectFeed(ValueError):
    """The redirect feed holds something other than redirect statements, or nothing."""


def redirect_feed(feed_lines: DataFrame | None) -> DataFrame | None:
    """Distinct ``(subj, pred, obj)`` of the strictly parsed feed lines; ``None`` when there is no feed.

    Lines that differ only in spacing give one row; blank lines are ignored.
    """
    if feed_lines is None:
        return None
    triples = parse_triples(feed_lines.where(~is_blank(F.col("value"))))
    return triples.select("subj", "pred", "obj").distinct()


def redirect_report(feed_lines: DataFrame) -> DataFrame:
    """One row per distinct predicate of the feed's statements, plus a null row for unparsable lines.

    ``lines`` counts distinct values per group; ``valid`` is true only for the
    redirect predicate.
    """
    values = distinct_statement_lines(feed_lines).where(~is_blank(F.col("value")))
    return (
        with_strict_parse(values).groupBy("pred")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("pred", "lines", F.coalesce(F.col("pred") == REDIRECT_PREDICATE, F.lit(False)).alias("valid"))
    )


def validate_redirects(feed_lines: DataFrame) -> DataFrame:
    """Fail unless the feed holds only redirect statements and at least one; return the report.

    Runs one Spark job over the per-predicate report, which has one row per
    distinct predicate, never one per line.  The error names every invalid
    predicate, or says that some lines do not parse.
    """
    rows = redirect_report(feed_lines).collect()
    invalid = [r for r in rows if not r["valid"]]
    if invalid:
        names = sorted(r["pred"] for r in invalid if r["pred"] is not None)
        problems = []
        if names:
            problems.append("predicates other than " + REDIRECT_PREDICATE + ": " + ", ".join(names))
        unparsed = [r["lines"] for r in invalid if r["pred"] is None]
        if unparsed:
            problems.append(f"{unparsed[0]} distinct lines that are not statements")
        raise InvalidRedirectFeed("invalid redirect feed: " + "; ".join(problems))
    if not rows:
        raise InvalidRedirectFeed("invalid redirect feed: it holds no redirect statement")
    spark = SparkSession.getActiveSession() or feed_lines.sparkSession
    return spark.createDataFrame(rows, "pred STRING, lines BIGINT, valid BOOLEAN")


def redirect_subjects(feed: DataFrame) -> DataFrame:
    """Distinct alias IRIs of a parsed feed."""
    return feed.select(F.col("subj").alias("alias")).distinct()


def exclude_redirected(triples: DataFrame, aliases: DataFrame | None) -> DataFrame:
    """Remove every triple whose subject is an alias; objects are not checked or rewritten.

    A left anti join on the subject.  The join strategy is left to Spark: the
    alias set is broadcast only when its measured size is under the broadcast
    threshold, otherwise both sides are shuffled on the IRI.
    """
    if aliases is None:
        return triples
    return triples.join(aliases.select(F.col("alias").alias("subj")), "subj", "left_anti")


def invert_redirects(facts: DataFrame) -> DataFrame:
    """Key facts by entity: a redirect fact goes to its target with the alias as value.

    Input ``(subj, field, obj, ...)``; adds ``uri`` and ``fact_value``.  Other
    facts keep their subject as ``uri`` and object as ``fact_value``.
    Redirects are one hop: a chain alias2 -> alias1 -> target gives alias1 the
    value alias2.
    """
    is_redirect = F.col("field") == REDIRECT
    return facts.withColumn("uri", F.when(is_redirect, F.col("obj")).otherwise(F.col("subj"))).withColumn(
        "fact_value", F.when(is_redirect, F.col("subj")).otherwise(F.col("obj"))
    )
