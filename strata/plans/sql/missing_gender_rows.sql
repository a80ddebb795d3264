-- Raw customers with a NULL gender code.
SELECT * FROM crm_cust_info WHERE cst_gndr IS NULL
