-- Flights departing from 2025-12-01: distinct active seats sold over the flight's own seats.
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
cap AS (SELECT flight_id, count(*) AS n FROM seats GROUP BY flight_id),
sold AS (SELECT flight_id, count(DISTINCT seat_id) AS n FROM facts WHERE is_active GROUP BY flight_id)
SELECT f.flight_id, f.flight_number, substr(f.origin, 1, 3) || '-' || substr(f.destination, 1, 3) AS route_code, f.departure_time,
       CAST(coalesce(cap.n, 0) AS BIGINT) AS total_seats,
       CAST(coalesce(sold.n, 0) AS BIGINT) AS booked_seats,
       CAST(coalesce(cap.n, 0) - coalesce(sold.n, 0) AS BIGINT) AS available_seats,
       CAST(CASE WHEN coalesce(cap.n, 0) > 0 THEN ((coalesce(sold.n, 0) * 20000 + cap.n) // (2 * cap.n)) / 100.0 END AS DECIMAL(10,2)) AS load_factor_pct
FROM flights f LEFT JOIN cap ON cap.flight_id = f.flight_id LEFT JOIN sold ON sold.flight_id = f.flight_id
WHERE f.departure_time >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
ORDER BY f.departure_time, f.flight_id
