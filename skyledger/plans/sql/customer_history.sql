-- Versions of each customer: a change opens one unless it repeats the values before it, a delete only ends one.
WITH events AS (
    SELECT customer_id, -1 AS seq, 'I' AS op, NULL::TIMESTAMPTZ AS committed_at, full_name, email, phone FROM customers
    UNION ALL SELECT DISTINCT customer_id, seq, op, committed_at, full_name, email, phone FROM customer_changes
),
compared AS (
    SELECT *, op != 'D' AND (lag(op) OVER w IS NULL OR lag(op) OVER w = 'D' OR lag(full_name) OVER w IS DISTINCT FROM full_name
                             OR lag(email) OVER w IS DISTINCT FROM email OR lag(phone) OVER w IS DISTINCT FROM phone) AS opens
    FROM events WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
),
turns AS (
    SELECT *, lead(committed_at) OVER w AS valid_to, lead(seq) OVER w IS NULL AS is_current
    FROM compared WHERE opens OR op = 'D' WINDOW w AS (PARTITION BY customer_id ORDER BY seq)
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY seq) AS INTEGER) AS version, full_name, email, phone,
       committed_at AS valid_from, valid_to, is_current
FROM turns WHERE opens
