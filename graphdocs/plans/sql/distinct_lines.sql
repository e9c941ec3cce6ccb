-- Distinct non-comment dump values with the number of rows carrying each.
SELECT value, count(*) AS copies FROM dump_lines WHERE NOT starts_with(value, '#') GROUP BY value
