-- Every product version (one per product and start date, larger id first) with its validity range.
SELECT prd_id,
       substring(prd_key, 7, length(rtrim(prd_key))) AS prd_key,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt AS valid_from,
       lead(prd_start_dt) OVER (PARTITION BY e ORDER BY prd_start_dt) AS valid_to,
       lead(prd_start_dt) OVER (PARTITION BY e ORDER BY prd_start_dt) IS NULL AS is_current
FROM (
    SELECT *, upper(trim(prd_key)) AS e,
           row_number() OVER (PARTITION BY upper(trim(prd_key)), prd_start_dt
                              ORDER BY prd_id DESC NULLS LAST, prd_key DESC NULLS LAST,
                                       prd_nm DESC NULLS LAST, prd_cost DESC NULLS LAST,
                                       prd_line DESC NULLS LAST, prd_end_dt DESC NULLS LAST) AS rn
    FROM crm_prd_info
    WHERE prd_key IS NOT NULL AND prd_start_dt IS NOT NULL) v
WHERE rn = 1
