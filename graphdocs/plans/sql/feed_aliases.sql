-- Distinct non-comment redirect-feed values that parse under the strict statement grammar, with their parts.
WITH lines AS (
    SELECT DISTINCT value FROM redirect_lines WHERE NOT starts_with(value, '#')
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
SELECT DISTINCT subj AS alias FROM parsed
