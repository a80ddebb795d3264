-- Every dated customer version (one per customer and date, larger id first), cleansed, with its range.
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       trim(cst_martial_status) AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY e ORDER BY cst_create_date) AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY e ORDER BY cst_create_date) IS NULL AS is_current
FROM (
    SELECT *, upper(rtrim(cst_key)) AS e,
           row_number() OVER (PARTITION BY upper(rtrim(cst_key)), cst_create_date
                              ORDER BY cst_id DESC NULLS LAST, cst_key DESC NULLS LAST,
                                       cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
                                       cst_martial_status DESC NULLS LAST,
                                       cst_gndr DESC NULLS LAST) AS rn
    FROM crm_cust_info
    WHERE cst_key IS NOT NULL AND cst_create_date IS NOT NULL) v
WHERE rn = 1
