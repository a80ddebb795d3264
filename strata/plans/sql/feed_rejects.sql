-- Data lines that do not load, with the reason.
SELECT file_name, line_no, line, reason FROM feed_lines_parsed WHERE reason IS NOT NULL
