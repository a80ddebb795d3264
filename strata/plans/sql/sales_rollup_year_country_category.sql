-- Revenue by year, country and category with subtotals.
SELECT CAST(3 - (grouping(year) + grouping(country) + grouping(cat)) AS INTEGER) AS level,
       year, country, cat, CAST(sum(sls_sales) AS DECIMAL(28, 2)) AS revenue, count(*) AS lines
FROM star_wide GROUP BY ROLLUP (year, country, cat)
