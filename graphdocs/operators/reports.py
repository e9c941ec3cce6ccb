"""Reports over built documents and parsed statements: sizes, coverage, curation lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphdocs.operators.documents import field_of
from graphdocs.operators.ranking import global_rank
from graphdocs.plans.tables import stored
from graphdocs.vocabulary import LABEL_PREDICATES, LIST_FIELDS, URI

# A reference count as written: optional sign, then ASCII digits only.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def value_counts(documents: DataFrame, field: str, name: str) -> DataFrame:
    """Per distinct value of a list column: ``members`` (distinct uris) and ``mentions`` (all occurrences)."""
    exploded = documents.select(URI, F.explode(F.col(field)).alias(name))
    return exploded.groupBy(name).agg(
        F.countDistinct(URI).alias("members"), F.count(F.lit(1)).alias("mentions")
    )


def category_sizes(documents: DataFrame) -> DataFrame:
    """Members and mentions of every category."""
    return value_counts(documents, "category", "category")


def template_usage(documents: DataFrame) -> DataFrame:
    """Documents using each template and their share of all documents.

    The document total is one number, counted by a separate job and folded
    into the plan as a literal.  Both read the templates from a written table.
    """
    documents = stored(documents.select(URI, "template"), "templates")
    total = documents.count()
    used = value_counts(documents, "template", "template").select("template", F.col("members").alias("documents"))
    return used.select("template", "documents", (F.col("documents") / F.lit(float(max(total, 1)))).alias("share"))


def document_field_stats(documents: DataFrame, fields: tuple[str, ...] = LIST_FIELDS) -> DataFrame:
    """One row for all documents ('*') and one per list column: documents with it, values in total.

    A single aggregation pass; the per-field rows are unpivoted from it.
    """
    aggs = [F.count(F.lit(1)).alias("_all")]
    for f in fields:
        aggs.append(F.count(F.when(F.size(f) > 0, 1)).alias(f"_d_{f}"))
        aggs.append(F.coalesce(F.sum(F.size(f)), F.lit(0)).cast("bigint").alias(f"_v_{f}"))
    totals = documents.agg(*aggs)
    rows = [F.struct(F.lit("*").alias("field"), F.col("_all").alias("documents"), F.lit(0).cast("bigint").alias("values"))]
    rows += [
        F.struct(F.lit(f).alias("field"), F.col(f"_d_{f}").alias("documents"), F.col(f"_v_{f}").alias("values"))
        for f in fields
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def entities_missing_fields(documents: DataFrame) -> DataFrame:
    """Documents lacking a description, a type or a category, with their empty list columns."""
    checked = ("ref_count", "description", "type", "category", "template", "redirect")
    missing = F.filter(
        F.array(*[F.when(F.size(c) == 0, F.lit(c)) for c in checked]), lambda x: x.isNotNull()
    )
    only_redirect = F.lit(True)
    for c in LIST_FIELDS:
        if c not in ("surface_form_keyword", "redirect"):
            only_redirect = only_redirect & (F.size(c) == 0)
    lacking = (F.size("description") == 0) | (F.size("type") == 0) | (F.size("category") == 0)
    return documents.where(lacking).select(
        URI, F.array_sort(missing).alias("missing"), only_redirect.alias("only_redirect")
    )


def repeated_descriptions(documents: DataFrame) -> DataFrame:
    """Per uri, description texts occurring more than once in its list, with their copies.

    Grouping by (uri, text) after an explode; a hub's repeated texts spread
    over many groups, and the counts combine map-side.
    """
    exploded = documents.select(URI, F.explode("description").alias("text"))
    return (
        exploded.groupBy(URI, "text").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def total_facts(documents: DataFrame) -> Column:
    """Total length of the seven lists of a document."""
    total = F.lit(0)
    for c in LIST_FIELDS:
        total = total + F.size(c)
    return total.cast("bigint")


def hub_entities(documents: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` documents with the longest redirect lists (ties by uri), ranked from 1.

    ``orderBy().limit()`` plans a top-k that keeps ``top`` rows per task, so no
    task sorts the whole table.
    """
    scored = documents.select(
        URI, F.size("redirect").cast("bigint").alias("redirects"), total_facts(documents).alias("facts")
    )
    best = scored.orderBy(F.col("redirects").desc(), F.col(URI).asc()).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.col("redirects").desc(), F.col(URI).asc())).alias("rank"),
        URI,
        "redirects",
        "facts",
    )


def popularity(ref_counts: Column) -> Column:
    """The largest integer-looking reference count fitting in BIGINT, or 0."""
    numeric = F.transform(
        F.filter(ref_counts, lambda v: v.rlike(INTEGER_TEXT)), lambda v: v.try_cast("bigint")
    )
    return F.coalesce(F.array_max(F.filter(numeric, lambda v: v.isNotNull())), F.lit(0).cast("bigint"))


def ref_count_ranking(documents: DataFrame) -> DataFrame:
    """Each document's popularity, ranked descending with ties by uri, from 1."""
    scored = documents.select(URI, popularity(F.col("ref_count")).alias("popularity"))
    return global_rank(scored, [F.col("popularity").desc(), F.col(URI).asc()]).select(URI, "popularity", "rank")


def predicate_coverage(triples: DataFrame) -> DataFrame:
    """Per predicate of the parsed statements: its field (or null), statements and distinct subjects."""
    return triples.groupBy("pred").agg(
        F.count(F.lit(1)).alias("statements"), F.countDistinct("subj").alias("subjects")
    ).select("pred", field_of(F.col("pred")).alias("field"), "statements", "subjects")


def label_language_coverage(triples: DataFrame) -> DataFrame:
    """Per lower-cased label language ('' for none): entities, labels and empty labels."""
    labels = triples.where(F.col("literal") & F.col("pred").isin(*LABEL_PREDICATES))
    return labels.groupBy(F.coalesce(F.lower("lang"), F.lit("")).alias("lang")).agg(
        F.countDistinct("subj").alias("entities"),
        F.count(F.lit(1)).alias("labels"),
        F.count(F.when(F.col("obj") == "", 1)).alias("empty_labels"),
    )
