-- NULL, blank, padded and distinct counts of every raw column (values compared as text).
SELECT 'crm_cust_info' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE rtrim(value) = '') AS blank_count,
       count(*) FILTER (WHERE value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(DISTINCT value) AS distinct_count
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM crm_cust_info) v
UNPIVOT INCLUDE NULLS (value FOR column_name IN (cst_id, cst_key, cst_firstname, cst_lastname, cst_martial_status, cst_gndr, cst_create_date))
GROUP BY column_name
UNION ALL
SELECT 'crm_prd_info' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE rtrim(value) = '') AS blank_count,
       count(*) FILTER (WHERE value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(DISTINCT value) AS distinct_count
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM crm_prd_info) v
UNPIVOT INCLUDE NULLS (value FOR column_name IN (prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt))
GROUP BY column_name
UNION ALL
SELECT 'crm_sales_details' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE rtrim(value) = '') AS blank_count,
       count(*) FILTER (WHERE value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(DISTINCT value) AS distinct_count
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM crm_sales_details) v
UNPIVOT INCLUDE NULLS (value FOR column_name IN (sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price))
GROUP BY column_name
UNION ALL
SELECT 'erp_loc101' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE rtrim(value) = '') AS blank_count,
       count(*) FILTER (WHERE value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(DISTINCT value) AS distinct_count
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_loc101) v
UNPIVOT INCLUDE NULLS (value FOR column_name IN (cid, cntry))
GROUP BY column_name
UNION ALL
SELECT 'erp_cust_az12' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE rtrim(value) = '') AS blank_count,
       count(*) FILTER (WHERE value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(DISTINCT value) AS distinct_count
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_cust_az12) v
UNPIVOT INCLUDE NULLS (value FOR column_name IN (cid, bdate, gen))
GROUP BY column_name
UNION ALL
SELECT 'erp_px_cat_g1v2' AS table_name, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE value IS NULL) AS null_count,
       count(*) FILTER (WHERE rtrim(value) = '') AS blank_count,
       count(*) FILTER (WHERE value LIKE ' %' OR value LIKE '% ') AS padded_count,
       count(DISTINCT value) AS distinct_count
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM erp_px_cat_g1v2) v
UNPIVOT INCLUDE NULLS (value FOR column_name IN (id, cat, subcat, maintenance))
GROUP BY column_name
