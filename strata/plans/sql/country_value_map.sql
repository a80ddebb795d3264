-- Raw country spellings, their standard names and row counts.
SELECT cntry AS raw_value,
       CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry) END AS mapped_value,
       count(*) AS rows
FROM erp_loc101 WHERE cid IS NOT NULL GROUP BY cntry
