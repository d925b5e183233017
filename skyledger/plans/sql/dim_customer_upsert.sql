-- Customer dimension after the upsert: the changed source overwrites, new ids are added, deleted ones stay.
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
SELECT coalesce(n.customer_id, o.customer_id) AS customer_key, coalesce(n.customer_id, o.customer_id) AS customer_id,
       CASE WHEN n.customer_id IS NOT NULL THEN n.full_name ELSE o.full_name END AS full_name,
       CASE WHEN n.customer_id IS NOT NULL THEN n.email ELSE o.email END AS email,
       CASE WHEN n.customer_id IS NOT NULL THEN n.phone ELSE o.phone END AS phone
FROM customers o FULL JOIN cur_customers n ON n.customer_id = o.customer_id
