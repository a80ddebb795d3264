-- Products ranked by revenue within their category, top ten with ties.
SELECT cat, product_key, prd_key, product_name, revenue, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT *, rank() OVER (PARTITION BY cat ORDER BY revenue DESC) AS rnk FROM (
        SELECT product_key, cat, prd_key, product_name,
               CAST(coalesce(sum(sls_sales), 0) AS DECIMAL(28, 2)) AS revenue
        FROM star_wide GROUP BY product_key, cat, prd_key, product_name) p) r
WHERE rnk <= 10
