-- Product dimension rows that no fact row refers to.
SELECT product_key, prd_key, cat, product_name FROM dim_product d
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_key = d.product_key)
