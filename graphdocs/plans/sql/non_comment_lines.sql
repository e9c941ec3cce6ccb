-- Dump rows whose value does not start with '#'.
SELECT line_id, value FROM dump_lines WHERE NOT starts_with(value, '#')
