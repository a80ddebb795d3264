-- Monthly revenue with a running total per year.
SELECT year, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(38, 2)) AS ytd_revenue
FROM monthly_sales WHERE year IS NOT NULL
