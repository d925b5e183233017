-- The 2025-12-01 snapshot: every seat of a flight departing after 12:00 UTC.
WITH inventory AS (
    SELECT s.seat_id, s.flight_id, s.seat_class, s.is_available, NOT s.is_available AS is_booked,
           f.flight_number, f.origin, f.destination, f.departure_time,
           CAST(trunc((epoch_us(f.departure_time) - epoch_us(TIMESTAMPTZ '2025-12-01 12:00:00+00')) / 86400000000.0) AS INTEGER) AS days_until_departure
    FROM seats s JOIN flights f ON f.flight_id = s.flight_id
    WHERE f.departure_time > TIMESTAMPTZ '2025-12-01 12:00:00+00'
)
SELECT seat_id, flight_id, DATE '2025-12-01' AS snapshot_date, is_available, is_booked, days_until_departure FROM inventory
