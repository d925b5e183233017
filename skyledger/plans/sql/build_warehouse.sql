-- Row counts of a first warehouse load at 2025-12-01 12:00 UTC.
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
SELECT 'dim_date' AS table_name, CAST(4018 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_customer', (SELECT count(*) + 1 FROM customers)
UNION ALL SELECT 'dim_route', (SELECT count(*) + 1 FROM (SELECT DISTINCT origin, destination FROM flights))
UNION ALL SELECT 'dim_flight', (SELECT count(*) + 1 FROM flights)
UNION ALL SELECT 'dim_seat', (SELECT count(*) + 1 FROM seats)
UNION ALL SELECT 'fact_bookings', (SELECT count(*) FROM facts)
UNION ALL SELECT 'fact_seat_inventory', (SELECT count(*) FROM seats s JOIN flights f ON f.flight_id = s.flight_id
                                          WHERE f.departure_time > TIMESTAMPTZ '2025-12-01 12:00:00+00')
UNION ALL SELECT 'etl_metadata', 6
