-- Silver string values longer than their declared widths.
SELECT table_name, column_name, value, length FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value, CAST(length(cst_key) AS INTEGER) AS length, 50 AS width FROM silver_customers
    UNION ALL SELECT 'crm_cust_info', 'cst_firstname', cst_firstname, length(cst_firstname), 100 FROM silver_customers
    UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname, length(cst_lastname), 100 FROM silver_customers
    UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status, length(cst_marital_status), 50 FROM silver_customers
    UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, length(cst_gndr), 20 FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', 'cat_id', cat_id, length(cat_id), 50 FROM silver_products
    UNION ALL SELECT 'crm_prd_info', 'prd_key', prd_key, length(prd_key), 50 FROM silver_products
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm, length(prd_nm), 200 FROM silver_products
    UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line, length(prd_line), 100 FROM silver_products
    UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num, length(sls_ord_num), 50 FROM silver_sales
    UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', sls_prd_key, length(sls_prd_key), 50 FROM silver_sales
    UNION ALL SELECT 'erp_loc_a101', 'cid', cid, length(cid), 50 FROM silver_locations
    UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry, length(cntry), 100 FROM silver_locations
    UNION ALL SELECT 'erp_cust_az12', 'cid', cid, length(cid), 50 FROM silver_demographics
    UNION ALL SELECT 'erp_cust_az12', 'gen', gen, length(gen), 20 FROM silver_demographics
    UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id, length(id), 50 FROM silver_categories
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat, length(cat), 200 FROM silver_categories
    UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat, length(subcat), 200 FROM silver_categories
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance, length(maintenance), 200 FROM silver_categories
) w
WHERE length > width
