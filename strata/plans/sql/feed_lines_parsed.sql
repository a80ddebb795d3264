-- Every line of a known feed: target table, fields and, for data lines that do not load, why.
-- Column kinds per table, in feed order: L bigint, I int, D date or midnight timestamp, S string.
SELECT file_name, line_no, line, table_name,
       CASE WHEN line_no <= 1 THEN NULL
            WHEN len(f) <> len(k) THEN 'field_count'
            WHEN list_bool_or(list_transform(range(1, len(f) + 1), lambda i: f[i] <> '' AND (
                    (k[i] IN ('I', 'L') AND NOT regexp_full_match(f[i], '[+-]?[0-9]+'))
                 OR (k[i] = 'I' AND TRY_CAST(f[i] AS INTEGER) IS NULL)
                 OR (k[i] = 'L' AND TRY_CAST(f[i] AS BIGINT) IS NULL)
                 OR (k[i] = 'D' AND (NOT regexp_full_match(f[i], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                     OR try_strptime(f[i], '%Y-%m-%d') IS NULL))))) THEN 'bad_value'
            WHEN list_bool_or(list_transform(range(1, len(f) + 1),
                                             lambda i: k[i] = 'S' AND length(f[i]) > 50)) THEN 'too_long'
       END AS reason
FROM (
    SELECT file_name, line_no, line, table_name, string_split(line, ',') AS f,
           CASE table_name
                WHEN 'crm_cust_info' THEN ['L', 'S', 'S', 'S', 'S', 'S', 'D']
                WHEN 'crm_prd_info' THEN ['L', 'S', 'S', 'I', 'S', 'D', 'D']
                WHEN 'crm_sales_details' THEN ['S', 'S', 'L', 'I', 'I', 'I', 'I', 'I', 'I']
                WHEN 'erp_loc101' THEN ['S', 'S']
                WHEN 'erp_cust_az12' THEN ['S', 'D', 'S']
                ELSE ['S', 'S', 'S', 'S'] END AS k
    FROM (
        SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line,
               CASE WHEN starts_with(file_name, 'cust_info_') THEN 'crm_cust_info'
                    WHEN starts_with(file_name, 'prd_info_') THEN 'crm_prd_info'
                    WHEN starts_with(file_name, 'sales_details_') THEN 'crm_sales_details'
                    WHEN starts_with(file_name, 'loc_a101_') THEN 'erp_loc101'
                    WHEN starts_with(file_name, 'cust_az12_') THEN 'erp_cust_az12'
                    WHEN starts_with(file_name, 'px_cat_g1v2_') THEN 'erp_px_cat_g1v2' END AS table_name
        FROM feed_lines) named
    WHERE table_name IS NOT NULL) t
