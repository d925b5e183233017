-- The revenue-by-route report as exported to JSON and read back: the same rows as the report.
-- the per-seat mean rounded half-up to cents, and revenue of confirmed bookings.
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
)
SELECT substr(origin, 1, 3) || '-' || substr(destination, 1, 3) AS route_code,
       origin, destination,
       CAST(count(DISTINCT booking_id) AS BIGINT) AS total_bookings,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(((2 * sum(cents) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(20,2)) AS avg_price_per_seat,
       CAST(coalesce(sum(price) FILTER (WHERE is_active), 0) AS DECIMAL(20,2)) AS revenue_after_cancellations
FROM facts
GROUP BY origin, destination
ORDER BY total_revenue DESC, origin, destination
LIMIT 10
