-- Current product versions ending before they start.
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
       CAST(date_diff('day', CAST(prd_end_dt AS DATE), CAST(prd_start_dt AS DATE)) AS INTEGER) AS days_inverted
FROM silver_products WHERE prd_end_dt < prd_start_dt
