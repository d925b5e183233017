-- Twenty newest booked seats with customer, the booking's flight, seat, booking total and status.
SELECT b.booking_id, c.full_name AS customer, f.flight_number, s.seat_id, s.seat_number, b.total_price, b.status, b.booked_at
FROM booking_items i JOIN bookings b ON b.booking_id = i.booking_id JOIN customers c ON c.customer_id = b.customer_id
JOIN flights f ON f.flight_id = b.flight_id JOIN seats s ON s.seat_id = i.seat_id
ORDER BY b.booked_at DESC, b.booking_id DESC, s.seat_id
LIMIT 20
