-- Latest-snapshot occupancy per flight label as a whole percentage, flagged above 80.
WITH inventory AS (
    SELECT s.seat_id, s.flight_id, s.seat_class, s.is_available, NOT s.is_available AS is_booked,
           f.flight_number, f.origin, f.destination, f.departure_time,
           CAST(trunc((epoch_us(f.departure_time) - epoch_us(TIMESTAMPTZ '2025-12-01 12:00:00+00')) / 86400000000.0) AS INTEGER) AS days_until_departure
    FROM seats s JOIN flights f ON f.flight_id = s.flight_id
    WHERE f.departure_time > TIMESTAMPTZ '2025-12-01 12:00:00+00'
),
g AS (
    SELECT flight_number || ' (' || origin || ' → ' || destination || ')' AS flight,
           count(*) FILTER (WHERE is_booked) AS booked, count(*) FILTER (WHERE is_available) AS available
    FROM inventory GROUP BY flight_number, origin, destination
),
p AS (SELECT *, CASE WHEN booked + available > 0 THEN (booked * 200 + booked + available) // (2 * (booked + available)) ELSE 0 END AS pct FROM g)
SELECT flight, CAST(booked AS INTEGER) AS booked, CAST(available AS INTEGER) AS available,
       CAST(pct AS INTEGER) AS occupancy_pct, pct > 80 AS alert
FROM p
