-- Active revenue per booking day from 2025-11-01 with the mean of the last 7 listed days (6 places).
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
d AS (
    SELECT booking_date AS full_date, sum(cents) AS cents FROM facts
    WHERE is_active AND booking_date >= DATE '2025-11-01' AND booking_date <= DATE '2030-12-31'
    GROUP BY booking_date
),
w AS (
    SELECT full_date, cents,
           sum(cents) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wsum,
           count(*) OVER (ORDER BY full_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS wn
    FROM d
)
SELECT full_date, CAST(cents / 100.0 AS DECIMAL(20,2)) AS daily_revenue,
       CAST(((2 * wsum * 10000 + wn) // (2 * wn)) / 1000000.0 AS DECIMAL(20,6)) AS moving_avg_7_days
FROM w ORDER BY full_date
