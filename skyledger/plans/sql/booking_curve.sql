-- Inventory at 2025-12-01 12:00 UTC by whole days until departure, 0 to 30.
WITH inventory AS (
    SELECT s.seat_id, s.flight_id, s.seat_class, s.is_available, NOT s.is_available AS is_booked,
           f.flight_number, f.origin, f.destination, f.departure_time,
           CAST(trunc((epoch_us(f.departure_time) - epoch_us(TIMESTAMPTZ '2025-12-01 12:00:00+00')) / 86400000000.0) AS INTEGER) AS days_until_departure
    FROM seats s JOIN flights f ON f.flight_id = s.flight_id
    WHERE f.departure_time > TIMESTAMPTZ '2025-12-01 12:00:00+00'
)
SELECT days_until_departure, CAST(count(*) AS BIGINT) AS total_seats,
       CAST(count(*) FILTER (WHERE is_booked) AS BIGINT) AS booked_seats,
       CAST(((count(*) FILTER (WHERE is_booked) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS booking_rate_pct
FROM inventory
WHERE days_until_departure BETWEEN 0 AND 30
GROUP BY days_until_departure
ORDER BY days_until_departure
