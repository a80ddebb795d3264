-- Trimmed category rows, folded duplicates collapsed.
SELECT min(id) AS id, min(cat) AS cat, min(subcat) AS subcat, min(maintenance) AS maintenance,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
    SELECT trim(id) AS id, trim(cat) AS cat, trim(subcat) AS subcat, trim(maintenance) AS maintenance
    FROM erp_px_cat_g1v2
    WHERE id IS NOT NULL) t
GROUP BY upper(rtrim(id)), upper(rtrim(cat)), upper(rtrim(subcat)), upper(rtrim(maintenance))
