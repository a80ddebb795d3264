-- Active customers per first-purchase cohort and months since.
WITH cm AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m
            FROM star_wide WHERE order_date IS NOT NULL),
f AS (SELECT customer_key, min(m) AS cohort_month FROM cm GROUP BY customer_key),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month)
SELECT f.cohort_month,
       CAST((year(cm.m) - year(f.cohort_month)) * 12 + month(cm.m) - month(f.cohort_month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers
FROM cm JOIN f USING (customer_key) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
