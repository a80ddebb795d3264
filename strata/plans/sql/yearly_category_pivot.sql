-- Revenue per category and order year, one column per year.
SELECT cat,
       CAST(sum(sls_sales) FILTER (WHERE year = 2020) AS DECIMAL(28, 2)) AS rev_2020,
       CAST(sum(sls_sales) FILTER (WHERE year = 2021) AS DECIMAL(28, 2)) AS rev_2021,
       CAST(sum(sls_sales) FILTER (WHERE year = 2022) AS DECIMAL(28, 2)) AS rev_2022,
       CAST(sum(sls_sales) FILTER (WHERE year = 2023) AS DECIMAL(28, 2)) AS rev_2023,
       CAST(sum(sls_sales) FILTER (WHERE year = 2024) AS DECIMAL(28, 2)) AS rev_2024,
       CAST(sum(sls_sales) FILTER (WHERE order_date IS NULL) AS DECIMAL(28, 2)) AS rev_unknown
FROM star_wide GROUP BY cat
