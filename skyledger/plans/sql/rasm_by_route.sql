-- Active revenue per route over (500 km x distinct seats sold), rounded half-up to 4 places.
WITH facts AS (
    SELECT i.booking_item_id, i.booking_id, b.customer_id, s.flight_id, i.seat_id, i.price,
           CAST(round(i.price * 100) AS BIGINT) AS cents,
           b.status = 'CONFIRMED' AS is_active,
           b.status = 'CANCELLED' AS is_cancelled,
           CAST(timezone('UTC', b.booked_at) AS DATE) AS booking_date,
           CAST(hour(timezone('UTC', b.booked_at)) AS INTEGER) AS booking_hour,
           CAST(trunc((epoch_us(f.departure_time) - epoch_us(b.booked_at)) / 86400000000.0) AS INTEGER) AS lead_days,
           s.seat_class, f.flight_number, f.origin, f.destination,
           CAST(timezone('UTC', f.departure_time) AS DATE) AS departure_date
    FROM booking_items i
    JOIN bookings b ON b.booking_id = i.booking_id
    JOIN customers c ON c.customer_id = b.customer_id
    JOIN seats s ON s.seat_id = i.seat_id
    JOIN flights f ON f.flight_id = s.flight_id
),
routes AS (
    SELECT origin, destination, count(DISTINCT booking_id) AS bookings, sum(price) AS revenue,
           sum(cents) AS revenue_cents, count(DISTINCT seat_id) AS seats
    FROM facts WHERE is_active GROUP BY origin, destination
)
SELECT substr(origin, 1, 3) || '-' || substr(destination, 1, 3) AS route_code, origin, destination,
       CAST(bookings AS BIGINT) AS bookings, CAST(revenue AS DECIMAL(20,2)) AS total_revenue,
       CAST(500 AS INTEGER) AS distance_km, CAST(seats AS BIGINT) AS total_seats,
       CAST(((2 * revenue_cents * 10000 + 50000 * seats) // (2 * 50000 * seats)) / 10000.0 AS DECIMAL(20,4)) AS rasm
FROM routes
ORDER BY rasm DESC, origin, destination
