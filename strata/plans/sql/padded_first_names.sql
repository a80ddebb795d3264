-- Trimmed first names of rows whose name starts with spaces.
SELECT trim(cst_firstname) AS cst_firstname FROM crm_cust_info
WHERE rtrim(cst_firstname) <> trim(cst_firstname)
