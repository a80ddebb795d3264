-- Shipping lead time and late share per order month.
SELECT CAST(year(sls_order_dt) AS INTEGER) AS year, CAST(month(sls_order_dt) AS INTEGER) AS month,
       count(*) AS lines, avg(sls_ship_dt - sls_order_dt)::DOUBLE AS avg_days_to_ship,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) AS late_lines,
       (count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt))::DOUBLE / count(*) AS late_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL
GROUP BY 1, 2
