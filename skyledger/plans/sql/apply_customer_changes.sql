-- Customers with the change feed applied: per customer the highest seq wins, deletes remove.
WITH latest_c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM customer_changes
    ) WHERE rn = 1
),
cur_customers AS (
    SELECT customer_id, full_name, email, phone FROM customers
    WHERE customer_id NOT IN (SELECT customer_id FROM latest_c)
    UNION ALL
    SELECT customer_id, full_name, email, phone FROM latest_c WHERE op IN ('I', 'U')
)
SELECT * FROM cur_customers
