-- Members (distinct documents) and mentions (all facts) of every category of the built documents.
WITH lines AS (
    SELECT DISTINCT value FROM dump_lines WHERE NOT starts_with(value, '#')
), matched AS (
    SELECT value, regexp_extract(value, '(?s)^[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*(?:<([^> \t\n\r\v\f]+)>|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^> \t\n\r\v\f]+)>)?)[ \t\n\r\v\f]*\.[ \t\n\r\v\f]*(?:#.*)?\z', ['subj', 'pred', 'iri', 'text', 'lang', 'datatype']) AS m
    FROM lines
    WHERE regexp_full_match(value, '(?s)^[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*(?:<([^> \t\n\r\v\f]+)>|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^> \t\n\r\v\f]+)>)?)[ \t\n\r\v\f]*\.[ \t\n\r\v\f]*(?:#.*)?\z')
), parsed AS (
    SELECT value, m.subj AS subj, m.pred AS pred,
           CASE WHEN m.iri <> '' THEN m.iri ELSE m.text END AS obj,
           nullif(m.lang, '') AS lang, nullif(m.datatype, '') AS datatype,
           m.iri = '' AS literal
    FROM matched
),
feed_lines AS (
    SELECT DISTINCT value FROM redirect_lines WHERE NOT starts_with(value, '#')
), feed_matched AS (
    SELECT value, regexp_extract(value, '(?s)^[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*(?:<([^> \t\n\r\v\f]+)>|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^> \t\n\r\v\f]+)>)?)[ \t\n\r\v\f]*\.[ \t\n\r\v\f]*(?:#.*)?\z', ['subj', 'pred', 'iri', 'text', 'lang', 'datatype']) AS m
    FROM feed_lines
    WHERE regexp_full_match(value, '(?s)^[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*(?:<([^> \t\n\r\v\f]+)>|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^> \t\n\r\v\f]+)>)?)[ \t\n\r\v\f]*\.[ \t\n\r\v\f]*(?:#.*)?\z')
), feed_parsed AS (
    SELECT value, m.subj AS subj, m.pred AS pred,
           CASE WHEN m.iri <> '' THEN m.iri ELSE m.text END AS obj,
           nullif(m.lang, '') AS lang, nullif(m.datatype, '') AS datatype,
           m.iri = '' AS literal
    FROM feed_matched
), vocabulary(pred, field) AS (
    -- The nine predicates that feed document fields.
    VALUES ('http://lexvo.org/ontology#label', 'surface_form_keyword'),
           ('http://www.w3.org/2000/01/rdf-schema#label', 'surface_form_keyword'),
           ('http://dbpedia.org/property/refCount', 'ref_count'),
           ('http://dbpedia.org/ontology/abstract', 'description'),
           ('http://www.w3.org/2000/01/rdf-schema#comment', 'description'),
           ('http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'type'),
           ('http://purl.org/dc/terms/subject', 'category'),
           ('http://dbpedia.org/property/wikiPageUsesTemplate', 'template'),
           ('http://dbpedia.org/ontology/wikiPageRedirects', 'redirect')
), kept AS (
    SELECT p.* FROM parsed p WHERE p.subj NOT IN (SELECT subj FROM feed_parsed)
), facts AS (
    SELECT CASE WHEN v.field = 'redirect' THEN k.obj ELSE k.subj END AS uri, v.field,
           CASE WHEN v.field = 'redirect' THEN k.subj ELSE k.obj END AS fact
    FROM kept k JOIN vocabulary v ON k.pred = v.pred
)
SELECT fact AS category, count(DISTINCT uri) AS members, count(*) AS mentions
FROM facts WHERE field = 'category' GROUP BY fact
