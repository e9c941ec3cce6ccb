-- Every delivered dump row, unchanged.
SELECT line_id, file_name, line_no, value FROM dump_lines
