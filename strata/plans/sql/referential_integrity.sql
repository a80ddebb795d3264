-- Child rows, NULL keys and dangling keys per Silver link.
SELECT 'sales_customer' AS link, count(*) AS child_rows,
       count(*) FILTER (WHERE sls_cust_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE sls_cust_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM silver_customers c WHERE c.cst_id = s.sls_cust_id)) AS orphan_rows
FROM silver_sales s
UNION ALL
SELECT 'sales_product', count(*), count(*) FILTER (WHERE sls_prd_key IS NULL),
       count(*) FILTER (WHERE sls_prd_key IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM silver_products p WHERE upper(rtrim(p.prd_key)) = upper(rtrim(s.sls_prd_key))))
FROM silver_sales s
UNION ALL
SELECT 'product_category', count(*), count(*) FILTER (WHERE cat_id IS NULL),
       count(*) FILTER (WHERE cat_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM silver_categories c WHERE upper(rtrim(c.id)) = upper(rtrim(p.cat_id))))
FROM silver_products p
UNION ALL
SELECT 'demographics_customer', count(*), count(*) FILTER (WHERE cid IS NULL),
       count(*) FILTER (WHERE cid IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))))
FROM silver_demographics d
UNION ALL
SELECT 'location_customer', count(*), count(*) FILTER (WHERE cid IS NULL),
       count(*) FILTER (WHERE cid IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM silver_customers c WHERE upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))))
FROM silver_locations l
