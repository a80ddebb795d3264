-- Newest version per trimmed, folded product key; key split from the raw key.
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7, length(rtrim(prd_key))) AS prd_key,
       trim(prd_nm) AS prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       prd_start_dt, prd_end_dt,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY upper(trim(prd_key))
        ORDER BY prd_start_dt DESC NULLS LAST, prd_id DESC NULLS LAST,
                 prd_key DESC NULLS LAST, prd_nm DESC NULLS LAST, prd_cost DESC NULLS LAST,
                 prd_line DESC NULLS LAST, prd_end_dt DESC NULLS LAST) AS rn
    FROM crm_prd_info
    WHERE prd_key IS NOT NULL) t
WHERE rn = 1
