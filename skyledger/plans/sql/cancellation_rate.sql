-- Cancelled share of booked seats per route with more than five booked seats.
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
    SELECT origin, destination, count(*) AS n, count(*) FILTER (WHERE is_cancelled) AS c
    FROM facts GROUP BY origin, destination HAVING count(*) > 5
)
SELECT substr(origin, 1, 3) || '-' || substr(destination, 1, 3) AS route_code, origin, destination,
       CAST(n AS BIGINT) AS total_bookings, CAST(c AS BIGINT) AS cancelled_bookings,
       CAST(((c * 20000 + n) // (2 * n)) / 100.0 AS DECIMAL(10,2)) AS cancellation_rate_pct
FROM routes
ORDER BY cancellation_rate_pct DESC, origin, destination
