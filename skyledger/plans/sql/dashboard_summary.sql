-- One row: active revenue and orders, customers plus the placeholder, mean active seat price,
-- today's utilization and the cancelled share of booked seats.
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
inventory AS (
    SELECT s.seat_id, s.flight_id, s.seat_class, s.is_available, NOT s.is_available AS is_booked,
           f.flight_number, f.origin, f.destination, f.departure_time,
           CAST(trunc((epoch_us(f.departure_time) - epoch_us(TIMESTAMPTZ '2025-12-01 12:00:00+00')) / 86400000000.0) AS INTEGER) AS days_until_departure
    FROM seats s JOIN flights f ON f.flight_id = s.flight_id
    WHERE f.departure_time > TIMESTAMPTZ '2025-12-01 12:00:00+00'
)
SELECT CAST(coalesce((SELECT sum(cents) FROM facts WHERE is_active), 0) / 100.0 AS DECIMAL(20,2)) AS total_revenue,
       CAST((SELECT count(DISTINCT booking_id) FROM facts WHERE is_active) AS BIGINT) AS total_bookings,
       CAST((SELECT count(*) FROM customers) + 1 AS BIGINT) AS total_customers,
       CAST((SELECT CASE WHEN count(*) > 0 THEN ((2 * sum(cents) + count(*)) // (2 * count(*))) / 100.0 END FROM facts WHERE is_active) AS DECIMAL(20,2)) AS avg_booking_value,
       CAST((SELECT CASE WHEN count(*) > 0 THEN ((count(*) FILTER (WHERE is_booked) * 20000 + count(*)) // (2 * count(*))) / 100.0 END FROM inventory) AS DECIMAL(10,2)) AS utilization_pct,
       CAST((SELECT CASE WHEN count(*) > 0 THEN ((count(*) FILTER (WHERE is_cancelled) * 20000 + count(*)) // (2 * count(*))) / 100.0 END FROM facts) AS DECIMAL(10,2)) AS cancellation_rate
