-- Dump rows that are not comments, not blank and do not parse under the strict statement grammar.
SELECT line_id, file_name, line_no, value
FROM dump_lines
WHERE NOT starts_with(value, '#')
  AND NOT regexp_full_match(value, '[ \t\n\r\v\f]*')
  AND NOT regexp_full_match(value, '(?s)^[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*<([^> \t\n\r\v\f]+)>[ \t\n\r\v\f]*(?:<([^> \t\n\r\v\f]+)>|"((?:[^"\\]|\\.)*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^<([^> \t\n\r\v\f]+)>)?)[ \t\n\r\v\f]*\.[ \t\n\r\v\f]*(?:#.*)?\z')
