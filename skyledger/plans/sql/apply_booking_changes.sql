-- Bookings with the change feed applied: per booking the highest seq wins, deletes remove.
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
)
SELECT * FROM cur_bookings
