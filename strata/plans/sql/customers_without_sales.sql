-- Customer dimension rows that no fact row refers to.
SELECT customer_key, source_customer_id, customer_number, country FROM dim_customer d
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = d.customer_key)
