-- Buying customers by number of active orders, with their share of all buying customers.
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
per_customer AS (SELECT customer_id, count(DISTINCT booking_id) AS n FROM facts WHERE is_active GROUP BY customer_id),
typed AS (
    SELECT CASE WHEN n = 1 THEN 'One-time' WHEN n <= 3 THEN 'Occasional (2-3)'
                WHEN n <= 10 THEN 'Frequent (4-10)' ELSE 'Very Frequent (10+)' END AS customer_type
    FROM per_customer
),
counted AS (SELECT customer_type, count(*) AS c FROM typed GROUP BY customer_type)
SELECT customer_type, CAST(c AS BIGINT) AS customer_count,
       CAST(((c * 20000 + sum(c) OVER ()) // (2 * sum(c) OVER ())) / 100.0 AS DECIMAL(10,2)) AS percentage
FROM counted
