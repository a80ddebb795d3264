-- Raw sales lines touched by each repair.
WITH r AS (
    SELECT *, sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_cust_id IS NOT NULL AS keyed
    FROM crm_sales_details),
d AS (
    SELECT *,
        CASE WHEN sls_order_dt IS NULL OR sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8 THEN NULL
             ELSE try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END AS o,
        CASE WHEN sls_ship_dt IS NULL OR sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
             ELSE try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') END AS s,
        CASE WHEN sls_due_dt IS NULL OR sls_due_dt = 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 THEN NULL
             ELSE try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') END AS u
    FROM r)
SELECT 'amount_recomputed' AS check_name,
       count(*) FILTER (WHERE keyed AND coalesce(sls_sales IS NULL OR sls_sales <= 0
           OR sls_sales <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)), false)) AS lines FROM d
UNION ALL SELECT 'price_derived', count(*) FILTER (WHERE keyed AND (sls_price IS NULL OR sls_price <= 0)) FROM d
UNION ALL SELECT 'order_date_nulled', count(*) FILTER (WHERE keyed AND sls_order_dt IS NOT NULL AND o IS NULL) FROM d
UNION ALL SELECT 'ship_date_nulled', count(*) FILTER (WHERE keyed AND sls_ship_dt IS NOT NULL AND s IS NULL) FROM d
UNION ALL SELECT 'due_date_nulled', count(*) FILTER (WHERE keyed AND sls_due_dt IS NOT NULL AND u IS NULL) FROM d
UNION ALL SELECT 'dropped_missing_key', count(*) FILTER (WHERE NOT keyed) FROM d
