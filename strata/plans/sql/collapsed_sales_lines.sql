-- Groups of cleansed lines that several raw lines collapsed into.
SELECT min(sls_ord_num) AS sls_ord_num, min(sls_prd_key) AS sls_prd_key, sls_cust_id,
       sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       count(*) AS raw_lines
FROM sales_lines
GROUP BY upper(rtrim(sls_ord_num)), upper(rtrim(sls_prd_key)), sls_cust_id, sls_order_dt,
         sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
HAVING count(*) > 1
