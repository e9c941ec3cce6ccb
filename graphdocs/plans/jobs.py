"""Jobs over a folder of project tables: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the line tables ``dump_lines``, ``redirect_lines`` and
``ontology_lines``, the change feed ``changesets`` and the lookup log
``lookups`` as Parquet.  Jobs that publish something write it to a fresh
folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphdocs.functions import names, text
from graphdocs.operators import documents as docs
from graphdocs.operators import changes, graph, learning, lookup, related, schema, sketches
from graphdocs.operators import redirects as rd
from graphdocs.operators import reports
from graphdocs.operators import statements as st
from graphdocs.plans import publish, versions
from graphdocs.plans.documents import build_documents, entity_facts, feed_aliases
from graphdocs.plans.tables import Tables, fresh_folder, stored
from graphdocs.sources import sinks
from graphdocs.vocabulary import DOCUMENT_COLUMNS, DOCUMENT_DDL, SAME_AS_PREDICATE, URI

TRIPLE_OUT = ("value", "subj", "pred", "obj", "lang", "datatype")


# ---------------------------------------------------------------- lines and statements


def load_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered dump line, unchanged, with its id, file and line number."""
    return Tables(spark, folder).dump().select("line_id", "file_name", "line_no", "value")


def parse_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dump lines parsed with the strict grammar, with language tag and datatype."""
    return st.parse_triples(Tables(spark, folder).dump()).select(*TRIPLE_OUT)


def parse_triples_loose(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dump lines matched with the original loose pattern."""
    return st.parse_triples_loose(Tables(spark, folder).dump())


def drop_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Dump rows whose value does not start with '#'."""
    return st.drop_comments(Tables(spark, folder).dump()).select("line_id", "value")


def dedupe_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-comment raw values with their number of copies."""
    return st.dedupe_statements(st.drop_comments(Tables(spark, folder).dump()))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected dump rows to a quarantine table, build the documents from the others, and return the rejected."""
    lines = Tables(spark, folder).dump().select("line_id", "file_name", "line_no", "value")
    return publish.index_checked_lines(lines, fresh_folder(spark, "quarantine"))


def line_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: rows, comments, blanks, parsed, rejected and distinct values."""
    return st.line_reject_report(Tables(spark, folder).dump())


def syntax_mode_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lines where the strict and the loose grammar disagree."""
    return st.syntax_mode_diff(Tables(spark, folder).dump())


def predicate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every predicate of the dump with its field, statements and subjects."""
    return reports.predicate_coverage(st.parse_triples(Tables(spark, folder).dump()))


# ---------------------------------------------------------------- names


def _subjects(spark: SparkSession, folder: str) -> DataFrame:
    return st.parse_triples(Tables(spark, folder).dump()).select(F.col("subj").alias(URI)).distinct()


def local_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subjects with the resource namespace removed."""
    return _subjects(spark, folder).select(URI, names.local_name(F.col(URI)).alias("local_name"))


def decode_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subjects with their percent-decoded local names."""
    return _subjects(spark, folder).select(URI, names.decode_name(names.local_name(F.col(URI))).alias("decoded"))


def normalize_spacing(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subjects with their decoded names space-normalised."""
    decoded = names.decode_name(names.local_name(F.col(URI)))
    return _subjects(spark, folder).select(URI, names.normalize_spacing(decoded).alias("cleaned"))


def split_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct subjects with their cleaned names split at camel case."""
    cleaned = names.normalize_spacing(names.decode_name(names.local_name(F.col(URI))))
    return _subjects(spark, folder).select(URI, names.split_words(cleaned).alias("split"))


def _pivoted(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    triples = st.parse_triples(t.dump())
    return docs.pivot_entities(entity_facts(triples, feed_aliases(t.feed())))


def surface_forms(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entity and name derived from its uri."""
    return _pivoted(spark, folder).select(URI, F.explode(names.surface_forms(F.col(URI))).alias("form"))


# ---------------------------------------------------------------- redirect feed


def redirect_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct parsed statements of the redirect feed."""
    return rd.redirect_feed(Tables(spark, folder).feed())


def validate_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Per-predicate report of the feed; fails when the feed is invalid."""
    return rd.validate_redirects(Tables(spark, folder).feed())


def redirect_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct aliases of the validated feed."""
    return feed_aliases(Tables(spark, folder).feed())


def exclude_redirected(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed dump lines whose subject is not a feed alias."""
    t = Tables(spark, folder)
    kept = rd.exclude_redirected(st.parse_triples(t.dump()), feed_aliases(t.feed()))
    return kept.select("value", "subj", "pred", "obj")


# ---------------------------------------------------------------- fields and documents


def map_predicates(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed dump lines with the field of their predicate, or null."""
    return docs.map_predicates(st.parse_triples(Tables(spark, folder).dump())).select("value", "subj", "field", "obj")


def drop_unmapped(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed dump lines whose predicate feeds a field."""
    return docs.drop_unmapped(st.parse_triples(Tables(spark, folder).dump())).select("value", "subj", "field", "obj")


def invert_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Entity facts, redirect facts keyed by their target."""
    t = Tables(spark, folder)
    kept = rd.exclude_redirected(st.parse_triples(t.dump()), feed_aliases(t.feed()))
    facts = rd.invert_redirects(docs.drop_unmapped(kept))
    return facts.select(F.col("value").alias("value_line"), URI, "field", F.col("fact_value").alias("value"))


def pivot_entities(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entity with one sorted list per field; labels only as keywords."""
    return _pivoted(spark, folder).select(*DOCUMENT_COLUMNS)


def ensure_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Every entity's keyword list: labels merged with names derived from its uri."""
    return docs.ensure_keywords(_pivoted(spark, folder)).select(URI, "surface_form_keyword")


def merge_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyword of each entity with where it came from: label, uri or both."""
    return docs.keyword_sources(_pivoted(spark, folder))


def observed_field_set(spark: SparkSession, folder: str) -> DataFrame:
    """Fields fed by at least one fact, with facts and distinct entities."""
    t = Tables(spark, folder)
    facts = entity_facts(st.parse_triples(t.dump()), feed_aliases(t.feed()))
    return facts.groupBy("field").agg(F.count(F.lit(1)).alias("facts"), F.countDistinct(URI).alias("entities"))


def entity_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One search document per entity, feed aliases removed."""
    t = Tables(spark, folder)
    return build_documents(t.dump(), t.feed())


def entity_documents_without_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One search document per entity from the dump alone."""
    return build_documents(Tables(spark, folder).dump(), None)


def entity_documents_loose(spark: SparkSession, folder: str) -> DataFrame:
    """Parity build: loose line pattern, only the field columns some fact feeds, no feed."""
    return build_documents(Tables(spark, folder).dump(), None, syntax="loose", fields="observed")


# ---------------------------------------------------------------- publishing


def index_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Build the documents with the feed, publish them to a target folder and read it back."""
    t = Tables(spark, folder)
    return publish.index_entities(t.dump(), t.feed(), fresh_folder(spark, "index"))


def publish_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the documents as JSON lines, replacing the target, and read them back."""
    documents = entity_documents(spark, folder)
    target = fresh_folder(spark, "snapshot")
    sinks.publish_snapshot(documents, target, "json")
    return sinks.read_snapshot(spark, target, "json")


def bulk_export(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk lines of the documents, written as text files to a new folder."""
    lines = stored(sinks.bulk_lines(entity_documents(spark, folder), "entities", URI), "bulk-lines")
    target = fresh_folder(spark, "bulk")
    sinks.write_bulk(lines, target)
    return lines


# ---------------------------------------------------------------- reports over documents


def document_field_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and values per field."""
    return reports.document_field_stats(entity_documents(spark, folder))


def category_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members and mentions of every category."""
    return reports.category_sizes(entity_documents(spark, folder))


def template_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per template and their share."""
    return reports.template_usage(entity_documents(spark, folder))


def entities_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Documents lacking a description, a type or a category."""
    return reports.entities_missing_fields(entity_documents(spark, folder))


def repeated_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Description texts repeated within a document."""
    return reports.repeated_descriptions(entity_documents(spark, folder))


def hub_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred entities with the most aliases."""
    return reports.hub_entities(entity_documents(spark, folder))


def ref_count_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity of every document from its reference counts, ranked."""
    return reports.ref_count_ranking(entity_documents(spark, folder))


def label_language_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Entities, labels and empty labels per label language."""
    t = Tables(spark, folder)
    kept = rd.exclude_redirected(st.parse_triples(t.dump()), feed_aliases(t.feed()))
    return reports.label_language_coverage(kept)


def related_entities(spark: SparkSession, folder: str) -> DataFrame:
    """For every entity the ten most similar others by shared categories."""
    return related.related_entities(entity_documents(spark, folder))


# ---------------------------------------------------------------- redirect graph


def _edges(t: Tables) -> DataFrame:
    return graph.redirect_edges(st.parse_triples(t.dump()), rd.redirect_feed(t.feed())).checkpoint()


def resolve_redirect_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Every alias with the final entity its chain leads to, hops, and whether it cycles."""
    return graph.resolve_chains(_edges(Tables(spark, folder)))


def canonical_triples(spark: SparkSession, folder: str) -> DataFrame:
    """The graph with aliases replaced by the entities they lead to, written as a table and read back."""
    triples = st.parse_triples(Tables(spark, folder).dump())
    return stored(graph.canonical_triples(triples, resolve_redirect_chains(spark, folder)), "canonical-triples")


def redirect_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """IRIs connected by redirects grouped into clusters named by their smallest IRI."""
    return graph.redirect_clusters(_edges(Tables(spark, folder)))


def attach_feed_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Every entity with all aliases that finally lead to it."""
    return graph.attach_aliases(resolve_redirect_chains(spark, folder))


def dangling_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Redirects whose target has no facts and is no alias."""
    t = Tables(spark, folder)
    return graph.dangling_redirects(_edges(t), st.parse_triples(t.dump()))


def alias_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Feed aliases that have facts of their own in the dump."""
    t = Tables(spark, folder)
    return graph.alias_collisions(feed_aliases(t.feed()), st.parse_triples(t.dump()))


def feed_data_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Redirect edges of the dump and the feed compared edge by edge."""
    t = Tables(spark, folder)
    return graph.feed_data_overlap(_edges(t), rd.redirect_feed(t.feed()))


# ---------------------------------------------------------------- class hierarchy


def _ontology_triples(t: Tables) -> DataFrame:
    return st.parse_triples(t.ontology())


def type_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's types expanded to all ancestor classes."""
    t = Tables(spark, folder)
    closure = graph.transitive_closure(graph.subclass_edges(_ontology_triples(t)))
    return graph.type_closure(build_documents(t.dump(), t.feed()), closure)


def class_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Each ontology class with its depth, number of ancestors and direct parents."""
    return graph.class_depths(_ontology_triples(Tables(spark, folder)))


def class_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entities per class, through the hierarchy and directly."""
    return graph.class_entity_counts(type_closure(spark, folder))


# ---------------------------------------------------------------- links and literals


def inlink_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct linking pages and link lines per linked IRI."""
    return graph.inlink_counts(st.parse_triples(Tables(spark, folder).dump()))


def link_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every IRI of the page-link graph."""
    return graph.pagerank(st.parse_triples(Tables(spark, folder).dump()))


def link_distances(spark: SparkSession, folder: str) -> DataFrame:
    """The fewest page links from each of the ten most linked pages to every page they lead to."""
    triples = st.parse_triples(Tables(spark, folder).dump())
    return graph.link_distances(triples, graph.most_linked(triples))


def sameas_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's same-entity links to other editions, with their hosts."""
    t = Tables(spark, folder)
    kept = rd.exclude_redirected(st.parse_triples(t.dump()), feed_aliases(t.feed()))
    links = kept.where((F.col("pred") == SAME_AS_PREDICATE) & ~F.col("literal"))
    host = F.when(F.col("obj").contains("://"), F.lower(F.regexp_extract("obj", r"://([^/]*)", 1)))
    return links.groupBy(F.col("subj").alias(URI)).agg(
        F.array_sort(F.collect_set("obj")).alias("targets"), F.array_sort(F.collect_set(host)).alias("hosts")
    )


def decode_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Literal objects of the dump with their escapes decoded."""
    literals = st.parse_triples(Tables(spark, folder).dump()).where(F.col("literal"))
    return literals.select("value", "subj", "pred", text.decode_literal(F.col("obj")).alias("text"), "lang", "datatype")


# ---------------------------------------------------------------- lookups


def document_keyword_index(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword table that all lookups share, written and read back."""
    return stored(lookup.keyword_index(entity_documents(spark, folder)), "keywords")


def _lookup_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return Tables(spark, folder).lookups(), document_keyword_index(spark, folder)


def mention_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged lookup answered by exact keyword match, most referenced first."""
    return lookup.mention_lookup(*_lookup_inputs(spark, folder))


def fuzzy_mention_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged lookup answered within one typing error."""
    return lookup.fuzzy_mention_lookup(*_lookup_inputs(spark, folder))


def autocomplete_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The type-ahead prefix table, written for the search service and read back."""
    table = lookup.autocomplete_prefixes(document_keyword_index(spark, folder))
    target = fresh_folder(spark, "prefixes")
    table.write.mode("overwrite").parquet(target)
    return spark.read.schema("prefix STRING, rank INT, uri STRING").parquet(target)


def prefix_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged lookup answered from the prefix table."""
    lookups, keywords = _lookup_inputs(spark, folder)
    return lookup.prefix_lookup(lookups, lookup.autocomplete_prefixes(keywords))


def zero_hit_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised searches that no keyword matches."""
    return lookup.zero_hit_queries(*_lookup_inputs(spark, folder))


def lookup_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of lookups with an exact hit and clicks among the answers."""
    lookups, keywords = _lookup_inputs(spark, folder)
    return lookup.lookup_hit_rate(lookups, lookup.mention_lookup(lookups, keywords))


def query_reformulations(spark: SparkSession, folder: str) -> DataFrame:
    """Queries without a click and the entity clicked after rewording them."""
    return lookup.query_reformulations(*_lookup_inputs(spark, folder))


def ambiguous_surface_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised keywords shared by several entities."""
    return lookup.ambiguous_surface_forms(document_keyword_index(spark, folder))


# ---------------------------------------------------------------- change feed


def _base_triples(t: Tables) -> DataFrame:
    return st.parse_triples(t.dump()).select(*changes.TRIPLE).distinct()


def characteristic_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects grouped by the exact set of predicates they carry."""
    return schema.characteristic_sets(_base_triples(Tables(spark, folder)))


def apply_changesets(spark: SparkSession, folder: str) -> DataFrame:
    """The dump's triple set after the change feed, written as a table and read back.

    Rejected change rows go to a quarantine table beside it.
    """
    t = Tables(spark, folder)
    valid, bad = changes.split_changes(t.changesets())
    target = fresh_folder(spark, "triples")
    bad.write.mode("overwrite").parquet(target + "/quarantine")
    changes.apply_changes(_base_triples(t), valid).write.mode("overwrite").parquet(target + "/triples")
    ddl = "subj STRING, pred STRING, obj STRING, lang STRING, datatype STRING"
    return spark.read.schema(ddl).parquet(target + "/triples")


def _merged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, list[int]]:
    """The published documents before and after the change feed was merged, and the buckets that this wrote."""
    t = Tables(spark, folder)
    aliases, target = stored(feed_aliases(t.feed()), "aliases"), fresh_folder(spark, "documents")
    valid, _bad = changes.split_changes(t.changesets())
    first = versions.publish(build_documents(t.dump(), t.feed()), target)
    written = publish.merge_changes(target, _base_triples(t), stored(valid, "changes"), aliases)
    return versions.read(spark, target, DOCUMENT_DDL, first), versions.read(spark, target, DOCUMENT_DDL), written


def refresh_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document table after the change feed: touched documents rebuilt, the rest kept."""
    return _merged(spark, folder)[1]


def incremental_snapshot_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The merged document table, with each row's bucket and whether the merge wrote it."""
    _old, new, written = _merged(spark, folder)
    bucket = versions.bucket_of(F.col(URI))
    return new.withColumns({"bucket": bucket, "rewritten": bucket.isin(written) if written else F.lit(False)})


def statement_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each statement was present across the change feed, written as a table and read back."""
    t = Tables(spark, folder)
    valid, _bad = changes.split_changes(t.changesets())
    return stored(changes.statement_history(_base_triples(t), valid), "history")


def document_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Uris added, removed or changed by the change feed, with the changed fields."""
    old, new, _written = _merged(spark, folder)
    return changes.document_diff(old, new)


def late_changeset_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per changeset: publication, arrival span, late and redelivered changes."""
    return changes.late_changeset_report(Tables(spark, folder).changesets())


# ---------------------------------------------------------------- estimates


def approx_distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct subjects and exact statements per source file."""
    return sketches.approx_distinct_subjects(Tables(spark, folder).dump())


def approx_top_queries(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent normalised lookup queries."""
    return sketches.top_queries(Tables(spark, folder).lookups())


def description_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of description length over the documents."""
    return sketches.description_length_quantiles(entity_documents(spark, folder))


def index_shard_assignment(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Documents assigned to size-balanced index shards, oversized ones alone."""
    return sketches.assign_shards(entity_documents(spark, folder), shards)


# ---------------------------------------------------------------- learned jobs


def type_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """A class predicted for untyped documents and for the held-out fifth."""
    return learning.type_prediction(entity_documents(spark, folder))


def near_duplicate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of entities with nearly the same description text."""
    return learning.near_duplicates(entity_documents(spark, folder))


def lookup_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Every fuzzy candidate of every lookup, re-ranked by a model learned from clicks."""
    lookups, keywords = _lookup_inputs(spark, folder)
    candidates = lookup.fuzzy_mention_lookup(lookups, keywords, cut_hits=False)
    return learning.rerank_lookups(candidates, lookups)
