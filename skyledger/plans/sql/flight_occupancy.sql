-- Booked and free seats per flight number and route at 2025-12-01 12:00 UTC, with a label.
WITH inventory AS (
    SELECT s.seat_id, s.flight_id, s.seat_class, s.is_available, NOT s.is_available AS is_booked,
           f.flight_number, f.origin, f.destination, f.departure_time,
           CAST(trunc((epoch_us(f.departure_time) - epoch_us(TIMESTAMPTZ '2025-12-01 12:00:00+00')) / 86400000000.0) AS INTEGER) AS days_until_departure
    FROM seats s JOIN flights f ON f.flight_id = s.flight_id
    WHERE f.departure_time > TIMESTAMPTZ '2025-12-01 12:00:00+00'
)
SELECT flight_number || ' (' || origin || ' → ' || destination || ')' AS flight,
       CAST(count(*) FILTER (WHERE is_booked) AS INTEGER) AS booked,
       CAST(count(*) FILTER (WHERE is_available) AS INTEGER) AS available
FROM inventory
GROUP BY flight_number, origin, destination
ORDER BY flight_number, origin, destination
