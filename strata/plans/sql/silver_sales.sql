-- Cleansed lines with repeats (strings folded) collapsed to their smallest spelling.
SELECT min(sls_ord_num) AS sls_ord_num, min(sls_prd_key) AS sls_prd_key, sls_cust_id,
       sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM sales_lines
GROUP BY upper(rtrim(sls_ord_num)), upper(rtrim(sls_prd_key)), sls_cust_id, sls_order_dt,
         sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
