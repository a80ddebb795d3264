-- Cleansed lines whose amount differs from quantity times price, or with some parts missing.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price,
       CAST(sls_sales - sls_quantity * sls_price AS DECIMAL(38, 2)) AS gap
FROM silver_sales
WHERE (sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
       AND sls_sales <> sls_quantity * sls_price)
   OR ((sls_sales IS NULL)::INT + (sls_quantity IS NULL)::INT + (sls_price IS NULL)::INT BETWEEN 1 AND 2)
