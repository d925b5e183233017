-- Every customer ever seen: contact data of the latest insert or update, totals and segment of the current facts.
WITH latest_b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY seq DESC) AS rn FROM booking_changes
    ) WHERE rn = 1
),
cur_bookings AS (
    SELECT booking_id, booking_reference, customer_id, flight_id, total_price, booked_at, status FROM bookings
    WHERE booking_id NOT IN (SELECT booking_id FROM latest_b)
    UNION ALL
    SELECT booking_id, booking_reference, customer_id, flight_id, total_price, booked_at, status FROM latest_b WHERE op IN ('I', 'U')
),
latest_i AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_item_id ORDER BY seq DESC) AS rn FROM item_changes
    ) WHERE rn = 1
),
cur_items AS (
    SELECT booking_item_id, booking_id, seat_id, price FROM booking_items
    WHERE booking_item_id NOT IN (SELECT booking_item_id FROM latest_i)
    UNION ALL
    SELECT booking_item_id, booking_id, seat_id, price FROM latest_i WHERE op IN ('I', 'U')
),
latest_c AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM customer_changes
    ) WHERE rn = 1
),
cur_customers AS (
    SELECT customer_id, full_name, email, phone FROM customers
    WHERE customer_id NOT IN (SELECT customer_id FROM latest_c)
    UNION ALL
    SELECT customer_id, full_name, email, phone FROM latest_c WHERE op IN ('I', 'U')
),
contact AS (
    SELECT * FROM (
        SELECT customer_id, full_name, email, phone, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS rn FROM (
            SELECT customer_id, full_name, email, phone, -1 AS seq FROM customers
            UNION ALL SELECT customer_id, full_name, email, phone, seq FROM customer_changes WHERE op IN ('I', 'U')
        )
    ) WHERE rn = 1
),
totals AS (
    SELECT b.customer_id, count(DISTINCT b.booking_id) AS n, sum(i.price) AS spent, min(CAST(timezone('UTC', b.booked_at) AS DATE)) AS first_date
    FROM cur_items i JOIN cur_bookings b ON b.booking_id = i.booking_id JOIN cur_customers c ON c.customer_id = b.customer_id
    JOIN seats s ON s.seat_id = i.seat_id JOIN flights f ON f.flight_id = s.flight_id
    WHERE b.status = 'CONFIRMED' AND year(timezone('UTC', b.booked_at)) BETWEEN 2020 AND 2030
    GROUP BY b.customer_id
)
SELECT c.customer_id, c.full_name, c.email, c.phone, t.first_date AS first_booking_date, coalesce(t.n, 0) AS total_bookings,
       CAST(coalesce(t.spent, 0) AS DECIMAL(20,2)) AS total_spent, CASE WHEN coalesce(t.spent, 0) >= 50000 THEN 'VIP' WHEN coalesce(t.n, 0) >= 5 THEN 'Regular' WHEN coalesce(t.n, 0) > 1 THEN 'Occasional' ELSE 'One-time' END AS customer_segment
FROM contact c LEFT JOIN totals t ON t.customer_id = c.customer_id
