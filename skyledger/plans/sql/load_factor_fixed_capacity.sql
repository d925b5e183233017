-- Distinct active seats per flight number over a capacity of 10; pairs with a cancelled fact drop out.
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
fl AS (SELECT flight_id, flight_number FROM flights WHERE flight_id <> -1 UNION ALL SELECT -1, 'UNK000'),
pairs AS (
    SELECT fl.flight_number, f.seat_id, f.is_active, f.is_cancelled, f.booking_item_id
    FROM fl LEFT JOIN facts f ON f.flight_id = fl.flight_id
)
SELECT flight_number, CAST(count(DISTINCT seat_id) FILTER (WHERE is_active) * 100 / 10.0 AS DECIMAL(20,2)) AS load_factor_pct
FROM pairs
WHERE booking_item_id IS NULL OR NOT is_cancelled
GROUP BY flight_number
