-- Twelve months of 2025: orders, revenue, cancelled revenue and value-based cancellation rate, zero-filled.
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
m AS (
    SELECT CAST(month(booking_date) AS INTEGER) AS month, count(DISTINCT booking_id) AS bookings,
           sum(cents) AS cents, coalesce(sum(cents) FILTER (WHERE is_cancelled), 0) AS cancelled_cents
    FROM facts WHERE year(booking_date) = 2025 GROUP BY 1
),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT CAST(2025 AS INTEGER) AS year, months.month, monthname(make_date(2025, months.month, 1)) AS month_name,
       CAST(coalesce(bookings, 0) AS BIGINT) AS bookings,
       CAST(coalesce(cents, 0) / 100.0 AS DECIMAL(20,2)) AS revenue,
       CAST(coalesce(cancelled_cents, 0) / 100.0 AS DECIMAL(20,2)) AS cancelled_revenue,
       CAST(CASE WHEN coalesce(cents, 0) > 0 THEN ((cancelled_cents * 20000 + cents) // (2 * cents)) / 100.0 ELSE 0 END AS DECIMAL(10,2)) AS cancellation_rate_pct
FROM months LEFT JOIN m ON m.month = months.month
ORDER BY months.month
