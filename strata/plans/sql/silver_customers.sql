-- Newest record per folded customer number, cleansed (ties: greatest raw columns).
SELECT cst_id, cst_key,
       trim(cst_firstname) AS cst_firstname,
       trim(cst_lastname) AS cst_lastname,
       trim(cst_martial_status) AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY upper(rtrim(cst_key))
        ORDER BY cst_create_date DESC NULLS LAST, cst_id DESC NULLS LAST,
                 cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
                 cst_lastname DESC NULLS LAST, cst_martial_status DESC NULLS LAST,
                 cst_gndr DESC NULLS LAST) AS rn
    FROM crm_cust_info
    WHERE cst_key IS NOT NULL) t
WHERE rn = 1
