-- Cleansed lines without a customer or a product in the dimensions.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price,
       CASE WHEN NOT has_c AND NOT has_p THEN 'both' WHEN NOT has_c THEN 'customer'
            ELSE 'product' END AS reason
FROM (
    SELECT sd.*,
           EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_id = sd.sls_cust_id) AS has_c,
           EXISTS (SELECT 1 FROM silver_products p
                   WHERE upper(rtrim(p.prd_key)) = upper(rtrim(sd.sls_prd_key))) AS has_p
    FROM silver_sales sd) t
WHERE NOT has_c OR NOT has_p
