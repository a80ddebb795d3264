-- Customers whose known CRM and ERP genders disagree.
SELECT ci.cst_key, ci.cst_gndr AS crm_gender, ca.gen AS erp_gender
FROM silver_customers ci JOIN silver_demographics ca ON upper(rtrim(ci.cst_key)) = upper(rtrim(ca.cid))
WHERE ci.cst_gndr <> 'n/a' AND ca.gen <> 'n/a' AND ci.cst_gndr <> ca.gen
