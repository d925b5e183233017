-- Seats that two confirmed bookings hold, or whose flag disagrees with the confirmed bookings.
SELECT * FROM (
    SELECT s.seat_id, s.flight_id, s.seat_number, s.is_available, count(DISTINCT b.booking_id) AS confirmed_bookings,
           count(DISTINCT b.booking_id) > 1 AS double_sold, s.is_available = (count(DISTINCT b.booking_id) > 0) AS wrong_flag
    FROM seats s
    LEFT JOIN booking_items i ON i.seat_id = s.seat_id
    LEFT JOIN bookings b ON b.booking_id = i.booking_id AND b.status = 'CONFIRMED'
    GROUP BY s.seat_id, s.flight_id, s.seat_number, s.is_available
) WHERE double_sold OR wrong_flag
