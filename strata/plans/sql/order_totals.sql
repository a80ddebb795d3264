-- Cleansed lines rolled up to orders.
SELECT sls_ord_num, count(DISTINCT sls_cust_id) AS customers, min(sls_order_dt) AS order_date,
       count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS units,
       CAST(sum(sls_sales) AS DECIMAL(28, 2)) AS order_value
FROM silver_sales GROUP BY sls_ord_num
