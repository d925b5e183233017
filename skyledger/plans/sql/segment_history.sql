-- Periods of each customer in one segment, by running totals of active bookings.
WITH facts AS (
    SELECT i.booking_id, i.price, b.customer_id, b.booked_at
    FROM booking_items i
    JOIN bookings b ON b.booking_id = i.booking_id AND b.status = 'CONFIRMED'
    JOIN customers c ON c.customer_id = b.customer_id
    JOIN seats s ON s.seat_id = i.seat_id
    JOIN flights f ON f.flight_id = s.flight_id
    WHERE year(timezone('UTC', b.booked_at)) BETWEEN 2020 AND 2030
),
moments AS (
    SELECT customer_id, booked_at, count(DISTINCT booking_id) AS n, sum(price) AS spent FROM facts GROUP BY ALL
),
running AS (
    SELECT customer_id, booked_at, CAST(sum(n) OVER w AS BIGINT) AS n, CAST(sum(spent) OVER w AS DECIMAL(20,2)) AS spent
    FROM moments WINDOW w AS (PARTITION BY customer_id ORDER BY booked_at)
),
named AS (SELECT *, CASE WHEN spent >= 50000 THEN 'VIP' WHEN n >= 5 THEN 'Regular' WHEN n > 1 THEN 'Occasional' ELSE 'One-time' END AS segment FROM running),
turns AS (
    SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY booked_at) AS before FROM named
)
SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, segment AS customer_segment, booked_at AS valid_from,
       lead(booked_at) OVER w AS valid_to, n AS total_bookings, spent AS total_spent
FROM turns WHERE before IS DISTINCT FROM segment WINDOW w AS (PARTITION BY customer_id ORDER BY booked_at)
