-- Share of active booked seats per lead-time bucket, percentages rounded half-up.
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
buckets AS (
    SELECT CASE WHEN lead_days <= 1 THEN '0-1 days' WHEN lead_days <= 3 THEN '2-3 days'
                WHEN lead_days <= 7 THEN '4-7 days' WHEN lead_days <= 14 THEN '8-14 days'
                WHEN lead_days <= 30 THEN '15-30 days' ELSE '30+ days' END AS lead_time_bucket
    FROM facts WHERE is_active
),
counted AS (SELECT lead_time_bucket, count(*) AS n FROM buckets GROUP BY lead_time_bucket)
SELECT lead_time_bucket, CAST(n AS BIGINT) AS booking_count,
       CAST(((n * 20000 + sum(n) OVER ()) // (2 * sum(n) OVER ())) / 100.0 AS DECIMAL(10,2)) AS percentage
FROM counted
