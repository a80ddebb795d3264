-- Each month against the previous calendar month.
SELECT m.year, m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS growth
FROM monthly_sales m
LEFT JOIN monthly_sales p ON p.year * 12 + p.month = m.year * 12 + m.month - 1
WHERE m.year IS NOT NULL
