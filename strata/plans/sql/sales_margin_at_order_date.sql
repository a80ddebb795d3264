-- Every sales line with the cost of the product version valid on its order date.
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_quantity, s.sls_sales,
       h.prd_id, h.prd_cost AS unit_cost,
       CAST(s.sls_sales - s.sls_quantity * h.prd_cost AS DECIMAL(28, 2)) AS margin
FROM silver_sales s
LEFT JOIN product_history_scd2 h
  ON upper(rtrim(h.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
 AND h.valid_from <= s.sls_order_dt AND (h.valid_to IS NULL OR s.sls_order_dt < h.valid_to)
