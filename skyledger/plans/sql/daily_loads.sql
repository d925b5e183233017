-- Per day the facts loaded so far, as first seen, flagged once their booking was cancelled on a day since.
WITH days AS (SELECT TIMESTAMPTZ '2025-12-01 12:00:00+00' + n * INTERVAL 1 DAY AS as_of FROM range(8) t(n)),
booking_log AS (
    SELECT booking_id, -1 AS seq, 'I' AS op, customer_id, status, TIMESTAMPTZ '2025-12-01 12:00:00+00' AS committed_at FROM bookings
    UNION ALL SELECT booking_id, seq, op, customer_id, status, committed_at FROM booking_changes
),
item_log AS (
    SELECT booking_item_id, -1 AS seq, 'I' AS op, booking_id, seat_id, price, TIMESTAMPTZ '2025-12-01 12:00:00+00' AS committed_at FROM booking_items
    UNION ALL SELECT booking_item_id, seq, op, booking_id, seat_id, price, committed_at FROM item_changes
),
customer_log AS (
    SELECT customer_id, -1 AS seq, 'I' AS op, TIMESTAMPTZ '2025-12-01 12:00:00+00' AS committed_at FROM customers
    UNION ALL SELECT customer_id, seq, op, committed_at FROM customer_changes
),
b AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, booking_id ORDER BY seq DESC) AS rn FROM days JOIN booking_log ON committed_at <= as_of)
    WHERE rn = 1 AND op <> 'D'
),
i AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, booking_item_id ORDER BY seq DESC) AS rn FROM days JOIN item_log ON committed_at <= as_of)
    WHERE rn = 1 AND op <> 'D'
),
c AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, customer_id ORDER BY seq DESC) AS rn FROM days JOIN customer_log ON committed_at <= as_of)
    WHERE rn = 1 AND op <> 'D'
),
loaded AS (
    SELECT i.booking_item_id, min(i.as_of) AS since, arg_min(i.booking_id, i.as_of) AS booking_id, arg_min_null(i.price, i.as_of) AS price
    FROM i JOIN b ON b.as_of = i.as_of AND b.booking_id = i.booking_id
    JOIN c ON c.as_of = i.as_of AND c.customer_id = b.customer_id
    JOIN seats s ON s.seat_id = i.seat_id JOIN flights f ON f.flight_id = s.flight_id
    GROUP BY i.booking_item_id
),
flagged AS (
    SELECT l.booking_item_id, min(b.as_of) AS flagged_at
    FROM loaded l JOIN b ON b.booking_id = l.booking_id AND b.as_of >= l.since AND b.status = 'CANCELLED' GROUP BY l.booking_item_id
),
sold AS (SELECT DISTINCT i.as_of, i.seat_id FROM i JOIN b ON b.as_of = i.as_of AND b.booking_id = i.booking_id AND b.status = 'CONFIRMED'),
open_seats AS (
    SELECT d.as_of, count(*) AS n FROM days d JOIN flights f ON f.departure_time > d.as_of JOIN seats s ON s.flight_id = f.flight_id
    WHERE NOT EXISTS (SELECT 1 FROM sold WHERE sold.as_of = d.as_of AND sold.seat_id = s.seat_id) GROUP BY d.as_of
)
SELECT d.as_of, count(*) FILTER (l.since = d.as_of) AS new_facts, count(l.booking_item_id) AS total_facts,
       count(*) FILTER (g.flagged_at <= d.as_of) AS cancelled_facts,
       CAST(coalesce(sum(l.price) FILTER (g.flagged_at IS NULL OR g.flagged_at > d.as_of), 0) AS DECIMAL(20,2)) AS active_revenue,
       coalesce(any_value(o.n), 0) AS open_seats
FROM days d LEFT JOIN loaded l ON l.since <= d.as_of LEFT JOIN flagged g ON g.booking_item_id = l.booking_item_id
LEFT JOIN open_seats o ON o.as_of = d.as_of
GROUP BY d.as_of
