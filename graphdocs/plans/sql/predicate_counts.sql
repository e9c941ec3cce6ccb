-- Distinct non-comment dump values that parse under the strict statement grammar, with their parts.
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
)
SELECT pred,
       CASE pred
           WHEN 'http://lexvo.org/ontology#label' THEN 'surface_form_keyword'
           WHEN 'http://www.w3.org/2000/01/rdf-schema#label' THEN 'surface_form_keyword'
           WHEN 'http://dbpedia.org/property/refCount' THEN 'ref_count'
           WHEN 'http://dbpedia.org/ontology/abstract' THEN 'description'
           WHEN 'http://www.w3.org/2000/01/rdf-schema#comment' THEN 'description'
           WHEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' THEN 'type'
           WHEN 'http://purl.org/dc/terms/subject' THEN 'category'
           WHEN 'http://dbpedia.org/property/wikiPageUsesTemplate' THEN 'template'
           WHEN 'http://dbpedia.org/ontology/wikiPageRedirects' THEN 'redirect'
       END AS field,
       count(*) AS statements, count(DISTINCT subj) AS subjects
FROM parsed
GROUP BY pred
