-- Distinct order dates with key and calendar attributes (Sunday = 1).
SELECT full_date,
       CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       CAST(year(full_date) AS INTEGER) AS year,
       CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%B') AS month_name,
       CAST(day(full_date) AS INTEGER) AS day,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS weekday_number,
       strftime(full_date, '%A') AS weekday_name
FROM (SELECT DISTINCT sls_order_dt AS full_date FROM silver_sales WHERE sls_order_dt IS NOT NULL) t
