"""Fixed names of the document model: namespace, field names and the predicate vocabulary."""

from __future__ import annotations

# Namespace stripped from entity IRIs to get their local names.
RESOURCE_NAMESPACE = "http://dbpedia.org/resource/"

# Document fields, in the column order of a document row.
URI = "uri"
SURFACE_FORM_KEYWORD = "surface_form_keyword"
REF_COUNT = "ref_count"
DESCRIPTION = "description"
TYPE = "type"
CATEGORY = "category"
TEMPLATE = "template"
REDIRECT = "redirect"

LIST_FIELDS = (SURFACE_FORM_KEYWORD, REF_COUNT, DESCRIPTION, TYPE, CATEGORY, TEMPLATE, REDIRECT)
DOCUMENT_COLUMNS = (URI,) + LIST_FIELDS

# The predicate vocabulary: each predicate IRI and the document field it feeds.
PREDICATE_FIELDS = {
    "http://lexvo.org/ontology#label": SURFACE_FORM_KEYWORD,
    "http://www.w3.org/2000/01/rdf-schema#label": SURFACE_FORM_KEYWORD,
    "http://dbpedia.org/property/refCount": REF_COUNT,
    "http://dbpedia.org/ontology/abstract": DESCRIPTION,
    "http://www.w3.org/2000/01/rdf-schema#comment": DESCRIPTION,
    "http://www.w3.org/1999/02/22-rdf-syntax-ns#type": TYPE,
    "http://purl.org/dc/terms/subject": CATEGORY,
    "http://dbpedia.org/property/wikiPageUsesTemplate": TEMPLATE,
    "http://dbpedia.org/ontology/wikiPageRedirects": REDIRECT,
}

# Predicates the field-less jobs look at.
REDIRECT_PREDICATE = "http://dbpedia.org/ontology/wikiPageRedirects"
LABEL_PREDICATES = ("http://www.w3.org/2000/01/rdf-schema#label", "http://lexvo.org/ontology#label")
WIKI_LINK_PREDICATE = "http://dbpedia.org/ontology/wikiPageWikiLink"
SAME_AS_PREDICATE = "http://www.w3.org/2002/07/owl#sameAs"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SUBCLASS_OF = "http://www.w3.org/2000/01/rdf-schema#subClassOf"
OWL_CLASS = "http://www.w3.org/2002/07/owl#Class"
OWL_THING = "http://www.w3.org/2002/07/owl#Thing"

DOCUMENT_DDL = "uri STRING, " + ", ".join(f"{f} ARRAY<STRING>" for f in LIST_FIELDS)
