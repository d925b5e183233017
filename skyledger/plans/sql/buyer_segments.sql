-- Segment measures over customers with an active fact, mean seat price kept to 6 places.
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
people AS (SELECT customer_id FROM customers UNION SELECT -1),
metrics AS (
    SELECT p.customer_id,
           min(f.booking_date) AS first_booking_date,
           count(DISTINCT f.booking_id) AS total_bookings,
           coalesce(sum(f.price), 0) AS total_spent
    FROM people p
    LEFT JOIN facts f ON f.customer_id = p.customer_id AND f.is_active
         AND f.booking_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
    GROUP BY p.customer_id
),
segs AS (
    SELECT *, CASE WHEN total_spent >= 50000 THEN 'VIP' WHEN total_bookings >= 5 THEN 'Regular'
                   WHEN total_bookings > 1 THEN 'Occasional' ELSE 'One-time' END AS customer_segment
    FROM metrics
),
g AS (
    SELECT s.customer_segment, count(DISTINCT f.customer_id) AS customer_count,
           count(DISTINCT f.booking_id) AS total_bookings, count(*) AS seats, sum(f.cents) AS cents
    FROM facts f JOIN segs s ON s.customer_id = f.customer_id
    WHERE f.is_active
    GROUP BY s.customer_segment
)
SELECT customer_segment, CAST(customer_count AS BIGINT) AS customer_count, CAST(total_bookings AS BIGINT) AS total_bookings,
       CAST(cents / 100.0 AS DECIMAL(20,2)) AS total_revenue,
       CAST(((2 * cents * 10000 + seats) // (2 * seats)) / 1000000.0 AS DECIMAL(20,6)) AS avg_booking_value,
       CAST(((cents * 20000 + sum(cents) OVER ()) // (2 * sum(cents) OVER ())) / 100.0 AS DECIMAL(10,2)) AS revenue_share_pct
FROM g
ORDER BY total_revenue DESC
