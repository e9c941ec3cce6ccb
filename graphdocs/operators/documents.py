"""Facts to documents: map predicates to fields, gather one row per entity, merge keywords."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphdocs.functions.names import surface_forms
from graphdocs.vocabulary import (
    LIST_FIELDS,
    PREDICATE_FIELDS,
    RESOURCE_NAMESPACE,
    SURFACE_FORM_KEYWORD,
    URI,
)

def empty_list() -> Column:
    """An empty ``ARRAY<STRING>`` literal."""
    return F.array().cast("array<string>")


def field_of(pred: Column, vocabulary: Mapping[str, str] = PREDICATE_FIELDS) -> Column:
    """The document field of a predicate by exact, case-sensitive match; null when unknown."""
    fields = F.map_from_arrays(F.lit(list(vocabulary)), F.lit(list(vocabulary.values())))
    return F.try_element_at(fields, pred)


def map_predicates(triples: DataFrame, vocabulary: Mapping[str, str] = PREDICATE_FIELDS) -> DataFrame:
    """Add ``field``, the vocabulary field of ``pred`` or null."""
    return triples.withColumn("field", field_of(F.col("pred"), vocabulary))


def drop_unmapped(triples: DataFrame, vocabulary: Mapping[str, str] = PREDICATE_FIELDS) -> DataFrame:
    """Keep only triples whose predicate is in the vocabulary, with their ``field``.

    Written as an ``isin`` on the raw predicate so that Catalyst can push it
    below the line deduplication.
    """
    return map_predicates(triples.where(F.col("pred").isin(list(vocabulary))), vocabulary)


def collect_sorted(values: Column) -> Column:
    """All non-null values of a group, duplicates kept, sorted by code point."""
    return F.sort_array(F.collect_list(values))


def pivot_entities(facts: DataFrame, fields: Sequence[str] = LIST_FIELDS) -> DataFrame:
    """One row per ``uri`` with one sorted list per field; [] when a field has no fact, never null.

    Input ``(uri, field, fact_value)``.  A single hash aggregation with one
    conditional ``collect_list`` per field: the field set is fixed, so no pass
    is spent discovering pivot values, and lists are combined map-side before
    the shuffle on ``uri``.
    """
    aggs = [collect_sorted(F.when(F.col("field") == f, F.col("fact_value"))).alias(f) for f in fields]
    return facts.groupBy(URI).agg(*aggs)


def ensure_keywords(documents: DataFrame, namespace: str = RESOURCE_NAMESPACE) -> DataFrame:
    """Set ``surface_form_keyword`` to the sorted distinct union of labels and the uri's surface forms.

    A document without labels (or without the column at all) gets its surface
    forms alone.  Labels are taken as written: not cleaned, not lower-cased.
    """
    labels = (
        F.coalesce(F.col(SURFACE_FORM_KEYWORD), empty_list())
        if SURFACE_FORM_KEYWORD in documents.columns
        else empty_list()
    )
    merged = F.array_sort(F.array_union(labels, surface_forms(F.col(URI), namespace)))
    return documents.withColumn(SURFACE_FORM_KEYWORD, merged)


def keyword_sources(documents: DataFrame, namespace: str = RESOURCE_NAMESPACE) -> DataFrame:
    """Explain each keyword of a label-only document: from a 'label', the 'uri' or 'both'.

    Input is one row per uri with its label list in ``surface_form_keyword``
    (as :func:`pivot_entities` gives it).  Output ``(uri, keyword, source)``,
    one row per distinct keyword.  Exploding stays within the row, so no
    shuffle is needed.
    """
    labels = F.array_distinct(F.coalesce(F.col(SURFACE_FORM_KEYWORD), empty_list()))
    forms = surface_forms(F.col(URI), namespace)
    tagged = F.array_union(labels, forms)
    exploded = documents.select(
        URI, labels.alias("_labels"), forms.alias("_forms"), F.explode(tagged).alias("keyword")
    )
    in_label = F.array_contains(F.col("_labels"), F.col("keyword"))
    in_forms = F.array_contains(F.col("_forms"), F.col("keyword"))
    source = F.when(in_label & in_forms, "both").when(in_label, "label").otherwise("uri")
    return exploded.select(URI, "keyword", source.alias("source"))


def observed_fields(facts: DataFrame) -> list[str]:
    """Names of the fields some fact feeds, in document order (runs one small job)."""
    seen = {r["field"] for r in facts.select("field").distinct().collect()}
    return [f for f in LIST_FIELDS if f in seen]
