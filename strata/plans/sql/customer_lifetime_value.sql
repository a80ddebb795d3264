-- Purchases per customer.
SELECT customer_key, count(DISTINCT order_number) AS orders, count(*) AS lines,
       CAST(sum(sls_quantity) AS BIGINT) AS units, CAST(sum(sls_sales) AS DECIMAL(28, 2)) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM star_wide GROUP BY customer_key
