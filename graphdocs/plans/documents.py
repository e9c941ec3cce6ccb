"""The document build: dump lines (and an optional redirect feed) to one search document per entity.

    data lines -> drop comments -> dedupe lines -> parse --------------.
                                                                        +-> anti join on subject
    feed lines -> drop comments -> dedupe -> parse -> validate -> aliases'
        -> vocabulary predicates -> invert redirects -> one row per entity
        -> keywords from labels and the uri

The plan has two shuffles without a feed (the line deduplication and the
grouping by uri) and one more for the anti join when the alias set is too large
to broadcast.  The vocabulary filter is pushed below the deduplication, so only
statements that feed a field are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphdocs.operators.documents import (
    drop_unmapped,
    ensure_keywords,
    observed_fields,
    pivot_entities,
)
from graphdocs.operators.redirects import (
    exclude_redirected,
    invert_redirects,
    redirect_feed,
    redirect_subjects,
    validate_redirects,
)
from graphdocs.operators.statements import parse_lines
from graphdocs.vocabulary import LIST_FIELDS, PREDICATE_FIELDS, RESOURCE_NAMESPACE, SURFACE_FORM_KEYWORD, URI


def feed_aliases(feed_lines: DataFrame | None, validate: bool = True) -> DataFrame | None:
    """Validated distinct aliases of a feed, or ``None`` without a feed."""
    if feed_lines is None:
        return None
    if validate:
        validate_redirects(feed_lines)
    return redirect_subjects(redirect_feed(feed_lines))


def entity_facts(
    triples: DataFrame,
    aliases: DataFrame | None = None,
    vocabulary: Mapping[str, str] = PREDICATE_FIELDS,
) -> DataFrame:
    """``(uri, field, fact_value)`` facts: aliases removed as subjects, vocabulary kept, redirects inverted."""
    kept = exclude_redirected(triples, aliases)
    return invert_redirects(drop_unmapped(kept, vocabulary)).select(URI, "field", "fact_value")


def documents_from_triples(
    triples: DataFrame,
    aliases: DataFrame | None = None,
    *,
    fields: str = "fixed",
    vocabulary: Mapping[str, str] = PREDICATE_FIELDS,
    namespace: str = RESOURCE_NAMESPACE,
) -> DataFrame:
    """Documents from already parsed triples ``(subj, pred, obj)``, one per distinct statement."""
    facts = entity_facts(triples, aliases, vocabulary)
    if fields == "fixed":
        columns = list(LIST_FIELDS)
    elif fields == "observed":
        columns = observed_fields(facts)
    else:
        raise ValueError(f"unknown fields mode {fields!r}; use 'fixed' or 'observed'")
    documents = ensure_keywords(pivot_entities(facts, columns), namespace)
    ordered = [URI, SURFACE_FORM_KEYWORD] + [c for c in columns if c != SURFACE_FORM_KEYWORD]
    return documents.select(*ordered)


def build_documents(
    data_lines: DataFrame,
    feed_lines: DataFrame | None = None,
    *,
    syntax: str = "strict",
    fields: str = "fixed",
    vocabulary: Mapping[str, str] = PREDICATE_FIELDS,
    namespace: str = RESOURCE_NAMESPACE,
) -> DataFrame:
    """One search document per entity.

    ``data_lines`` and ``feed_lines`` hold the lines in a ``value`` column.
    Without a feed nothing is removed and no validation runs.  With one, the
    feed is validated first (one small Spark job) and raises
    :class:`~graphdocs.operators.redirects.InvalidRedirectFeed` naming the
    offending predicates; then every data triple whose subject is an alias is
    removed.  ``syntax='loose'`` and ``fields='observed'`` reproduce the
    original job's line pattern and data-dependent column set.

    Lists are sorted by code point, duplicates from distinct lines kept, []
    when empty.  ``surface_form_keyword`` is the sorted distinct union of the
    entity's labels as written and the names derived from its uri.
    """
    triples = parse_lines(data_lines, syntax).select("subj", "pred", "obj")
    aliases = feed_aliases(feed_lines)
    return documents_from_triples(triples, aliases, fields=fields, vocabulary=vocabulary, namespace=namespace)
