-- Fact lines shipped after their due date.
SELECT order_number, customer_key, product_key, ship_date, due_date,
       CAST(ship_date - due_date AS INTEGER) AS days_late
FROM fact_sales WHERE ship_date IS NOT NULL AND due_date IS NOT NULL AND ship_date > due_date
