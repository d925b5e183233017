-- Occupancy per flight from the live seat table, fullest first.
WITH g AS (
    SELECT f.flight_id, f.flight_number, f.origin || ' → ' || f.destination AS route,
           count(*) AS total_seats, count(*) FILTER (WHERE NOT s.is_available) AS booked_seats
    FROM flights f JOIN seats s ON s.flight_id = f.flight_id
    GROUP BY f.flight_id, f.flight_number, f.origin, f.destination
)
SELECT flight_id, flight_number, route, CAST(total_seats AS BIGINT) AS total_seats, CAST(booked_seats AS BIGINT) AS booked_seats,
       CAST(((booked_seats * 20000 + total_seats) // (2 * total_seats)) / 100.0 AS DECIMAL(10,2)) AS occupancy_rate
FROM g ORDER BY occupancy_rate DESC, flight_id
