-- Seat availability from the current bookings and items: taken when a current item of a CONFIRMED booking names it.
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
taken AS (SELECT DISTINCT i.seat_id FROM cur_items i JOIN cur_bookings b ON b.booking_id = i.booking_id WHERE b.status = 'CONFIRMED')
SELECT s.seat_id, s.flight_id, t.seat_id IS NULL AS is_available FROM seats s LEFT JOIN taken t ON t.seat_id = s.seat_id
