-- Revenue and lines by weekday of order date.
SELECT weekday_number, weekday_name, count(*) AS lines,
       CAST(sum(sls_sales) AS DECIMAL(28, 2)) AS revenue,
       sum(sls_sales)::DOUBLE / count(*) AS avg_line_value
FROM star_wide WHERE order_date IS NOT NULL GROUP BY weekday_number, weekday_name
