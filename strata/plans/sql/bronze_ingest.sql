-- Per delivered file: data lines, loaded rows and rejected lines.
SELECT file_name, table_name, count(*) FILTER (WHERE line_no > 1) AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND reason IS NULL) AS rows_loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected
FROM feed_lines_parsed GROUP BY file_name, table_name
