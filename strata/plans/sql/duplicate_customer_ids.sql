-- Raw customer rows ranked 2.. within their source id, newest first.
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                 cst_lastname NULLS FIRST, cst_martial_status NULLS FIRST,
                 cst_gndr NULLS FIRST) AS INTEGER) AS flag
    FROM crm_cust_info) t
WHERE flag > 1
