-- Per segment, active orders and revenue divided by the segment's customers, as doubles.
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
per_customer AS (
    SELECT s.customer_id, s.customer_segment,
           count(DISTINCT f.booking_id) AS orders, count(f.booking_item_id) AS seats,
           coalesce(sum(f.cents), 0) AS cents
    FROM segs s LEFT JOIN facts f ON f.customer_id = s.customer_id AND f.is_active
    GROUP BY s.customer_id, s.customer_segment
),
g AS (
    SELECT customer_segment, count(*) AS customer_count, sum(orders) AS total_bookings,
           sum(seats) AS seats, sum(cents) AS cents
    FROM per_customer GROUP BY customer_segment
)
SELECT customer_segment, CAST(customer_count AS BIGINT) AS customers,
       CASE WHEN customer_count > 0 THEN CAST(total_bookings AS DOUBLE) / customer_count ELSE 0.0 END AS avg_bookings,
       CASE WHEN customer_count > 0 THEN CAST(CAST(cents / 100.0 AS DECIMAL(20,2)) AS DOUBLE) / customer_count ELSE 0.0 END AS avg_lifetime_value
FROM g
