-- Ten newest bookings with reference, customer name and the booking's flight number.
SELECT b.booking_id, b.booking_reference, c.full_name, f.flight_number, b.booked_at
FROM bookings b JOIN customers c ON c.customer_id = b.customer_id JOIN flights f ON f.flight_id = b.flight_id
ORDER BY b.booked_at DESC, b.booking_id DESC
LIMIT 10
