-- Top 20 customers by active spend; never-booked customers show zeros, all-cancelled ones are left out.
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
info AS (SELECT customer_id, full_name, email FROM customers UNION ALL SELECT -1, 'Unknown Customer', 'unknown@example.com'),
per AS (
    SELECT i.customer_id, i.full_name, i.email,
           count(f.booking_item_id) AS n_all,
           count(f.booking_item_id) FILTER (WHERE f.is_active) AS seats,
           count(DISTINCT f.booking_id) FILTER (WHERE f.is_active) AS orders,
           coalesce(sum(f.cents) FILTER (WHERE f.is_active), 0) AS cents,
           min(f.booking_date) FILTER (WHERE f.is_active AND f.booking_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31') AS first_d,
           max(f.booking_date) FILTER (WHERE f.is_active AND f.booking_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31') AS last_d
    FROM info i LEFT JOIN facts f ON f.customer_id = i.customer_id
    GROUP BY i.customer_id, i.full_name, i.email
)
SELECT p.customer_id, p.full_name, p.email, s.customer_segment, CAST(p.orders AS BIGINT) AS total_bookings,
       CAST(p.cents / 100.0 AS DECIMAL(20,2)) AS total_spent,
       CAST(CASE WHEN p.seats > 0 THEN ((2 * p.cents + p.seats) // (2 * p.seats)) / 100.0 ELSE 0 END AS DECIMAL(20,2)) AS avg_booking_value,
       p.first_d AS first_booking_date, p.last_d AS last_booking_date
FROM per p JOIN segs s ON s.customer_id = p.customer_id
WHERE p.n_all = 0 OR p.seats > 0
ORDER BY total_spent DESC, p.customer_id
LIMIT 20
