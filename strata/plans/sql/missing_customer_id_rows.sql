-- Raw customers with a NULL source id.
SELECT * FROM crm_cust_info WHERE cst_id IS NULL
