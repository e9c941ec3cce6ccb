-- Per source file: delivered rows split into comments, blanks, strict statements and rejects.
WITH classified AS (
    SELECT file_name, value,
           CASE
               WHEN starts_with(value, '#') THEN 'comment'
               WHEN regexp_full_match(value, '[ \t\n\r\v\f]*') THEN 'blank'
               WHEN regexp_full_match(value, '(?s)^[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*(?:<([^> \t\n\r\v\f]+)>|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^> \t\n\r\v\f]+)>)?)[ \t\n\r\v\f]*\.[ \t\n\r\v\f]*(?:#.*)?\z') THEN 'parsed'
               ELSE 'rejected'
           END AS kind
    FROM dump_lines
)
SELECT file_name,
       count(*) AS rows,
       count(*) FILTER (WHERE kind = 'comment') AS comments,
       count(*) FILTER (WHERE kind = 'blank') AS blanks,
       count(*) FILTER (WHERE kind = 'parsed') AS parsed,
       count(*) FILTER (WHERE kind = 'rejected') AS rejected,
       count(DISTINCT value) AS distinct_values
FROM classified
GROUP BY file_name
