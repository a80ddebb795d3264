-- Revenue, units, orders and lines per order month.
SELECT year, month, CAST(sum(sls_sales) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(sls_quantity) AS BIGINT) AS units, count(DISTINCT order_number) AS orders,
       count(*) AS lines
FROM star_wide GROUP BY year, month
