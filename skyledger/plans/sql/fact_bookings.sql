-- Booking facts: items whose booking has a known customer and whose seat and seat's flight exist.
SELECT i.booking_item_id, i.booking_id, b.booking_reference, b.customer_id, s.flight_id, i.seat_id, i.price,
       CAST(strftime(timezone('UTC', b.booked_at), '%Y%m%d') AS INTEGER) AS booking_date_key,
       CAST(strftime(timezone('UTC', f.departure_time), '%Y%m%d') AS INTEGER) AS departure_date_key,
       b.status = 'CANCELLED' AS is_cancelled, CAST(NULL AS TIMESTAMPTZ) AS cancelled_at,
       CAST(trunc((epoch_us(f.departure_time) - epoch_us(b.booked_at)) / 86400000000.0) AS INTEGER) AS booking_to_departure_days,
       CAST(hour(timezone('UTC', b.booked_at)) AS INTEGER) AS booking_hour, b.booked_at
FROM booking_items i JOIN bookings b ON b.booking_id = i.booking_id JOIN customers c ON c.customer_id = b.customer_id
JOIN seats s ON s.seat_id = i.seat_id JOIN flights f ON f.flight_id = s.flight_id
