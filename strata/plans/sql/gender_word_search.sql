-- Raw customers whose gender text holds the word M, case ignored.
SELECT * FROM crm_cust_info
WHERE regexp_matches(cst_gndr, '(?i)(^|[^\pL\pN_])m([^\pL\pN_]|$)')
