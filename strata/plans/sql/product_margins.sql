-- Revenue, cost at current unit cost and margin per product.
SELECT product_key, prd_key, cat, product_name, CAST(sum(sls_quantity) AS BIGINT) AS units,
       CAST(sum(sls_sales) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS DECIMAL(28, 2)) AS cost,
       CAST(sum(sls_sales) - sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS DECIMAL(28, 2)) AS margin,
       CASE WHEN sum(sls_sales) IS NULL OR sum(sls_sales) = 0 THEN NULL
            ELSE (sum(sls_sales) - sum(CAST(sls_quantity AS BIGINT) * prd_cost))::DOUBLE / sum(sls_sales)::DOUBLE END AS margin_share
FROM star_wide GROUP BY product_key, prd_key, cat, product_name
