-- Active booked seats on weekdays versus weekends of the booking date, mean rounded half-up to cents.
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
SELECT isodow(booking_date) >= 6 AS is_weekend,
       CASE WHEN isodow(booking_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS period_type,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
       CAST(((2 * sum(cents) + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(20,2)) AS avg_price
FROM facts
WHERE is_active AND booking_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2
ORDER BY is_weekend
