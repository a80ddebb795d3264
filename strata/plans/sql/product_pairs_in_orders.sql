-- Product pairs bought together in at least 20 orders.
WITH items AS (SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key)) AS p FROM silver_sales
               WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
FROM items a JOIN items b ON a.sls_ord_num = b.sls_ord_num AND a.p < b.p
GROUP BY 1, 2 HAVING count(*) >= 20
