-- Twenty earliest flights of today's inventory departing from midnight today, with load factor.
WITH inventory AS (
    SELECT s.seat_id, s.flight_id, s.seat_class, s.is_available, NOT s.is_available AS is_booked,
           f.flight_number, f.origin, f.destination, f.departure_time,
           CAST(trunc((epoch_us(f.departure_time) - epoch_us(TIMESTAMPTZ '2025-12-01 12:00:00+00')) / 86400000000.0) AS INTEGER) AS days_until_departure
    FROM seats s JOIN flights f ON f.flight_id = s.flight_id
    WHERE f.departure_time > TIMESTAMPTZ '2025-12-01 12:00:00+00'
)
SELECT flight_id, flight_number, substr(origin, 1, 3) || '-' || substr(destination, 1, 3) AS route_code, departure_time,
       CAST(count(*) AS BIGINT) AS total_seats,
       CAST(count(*) FILTER (WHERE is_booked) AS BIGINT) AS booked_seats,
       CAST(count(*) - count(*) FILTER (WHERE is_booked) AS BIGINT) AS available_seats,
       CAST(((count(*) FILTER (WHERE is_booked) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS load_factor_pct
FROM inventory
WHERE departure_time >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
GROUP BY flight_id, flight_number, origin, destination, departure_time
ORDER BY departure_time, flight_id
LIMIT 20
