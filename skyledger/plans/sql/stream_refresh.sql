-- Facts from the current tables (all three feeds applied).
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
)
SELECT i.booking_item_id, i.booking_id, b.customer_id, i.seat_id, i.price, b.status = 'CANCELLED' AS is_cancelled
FROM cur_items i JOIN cur_bookings b ON b.booking_id = i.booking_id JOIN cur_customers c ON c.customer_id = b.customer_id
JOIN seats s ON s.seat_id = i.seat_id JOIN flights f ON f.flight_id = s.flight_id
