-- Customer numbers with several dimension rows.
SELECT customer_number, count(*) AS dim_rows, count(DISTINCT country) AS countries,
       count(DISTINCT (birthdate, gender)) AS birthdate_gender_pairs
FROM dim_customer GROUP BY customer_number HAVING count(*) > 1
