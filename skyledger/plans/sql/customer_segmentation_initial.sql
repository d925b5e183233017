-- First-load metrics: first date over all calendar-dated facts; totals over active facts; strict thresholds.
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
m AS (
    SELECT p.customer_id,
           min(f.booking_date) FILTER (WHERE f.booking_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31') AS first_booking_date,
           count(DISTINCT f.booking_id) FILTER (WHERE f.is_active) AS total_bookings,
           coalesce(sum(f.price) FILTER (WHERE f.is_active), 0) AS total_spent
    FROM people p LEFT JOIN facts f ON f.customer_id = p.customer_id
    GROUP BY p.customer_id
)
SELECT customer_id, first_booking_date, CAST(total_bookings AS INTEGER) AS total_bookings,
       CAST(total_spent AS DECIMAL(12,2)) AS total_spent,
       CASE WHEN total_spent > 50000 THEN 'VIP' WHEN total_bookings > 5 THEN 'Regular' ELSE 'One-time' END AS customer_segment
FROM m
