-- Revenue, units and buyers per country and category.
SELECT country, cat, CAST(sum(sls_sales) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(sls_quantity) AS BIGINT) AS units, count(DISTINCT customer_number) AS customers,
       count(*) AS lines
FROM star_wide GROUP BY country, cat
