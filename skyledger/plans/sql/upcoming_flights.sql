-- Flights departing strictly after 2025-12-01 12:00 UTC, soonest first.
SELECT * FROM flights WHERE departure_time > TIMESTAMPTZ '2025-12-01 12:00:00+00' ORDER BY departure_time, flight_id
