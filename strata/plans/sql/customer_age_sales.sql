-- Revenue and buyers by age in whole years on 2025-01-01.
SELECT CAST(CASE WHEN birthdate IS NULL THEN NULL
            ELSE 2025 - year(birthdate) - CASE WHEN (month(birthdate), day(birthdate)) > (1, 1) THEN 1 ELSE 0 END
            END AS INTEGER) AS age,
       count(DISTINCT customer_key) AS customers, CAST(sum(sls_sales) AS DECIMAL(28, 2)) AS revenue
FROM star_wide GROUP BY 1
