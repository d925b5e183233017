-- One row of inventory totals at 2025-12-01 12:00 UTC.
WITH inventory AS (
    SELECT s.seat_id, s.flight_id, s.seat_class, s.is_available, NOT s.is_available AS is_booked,
           f.flight_number, f.origin, f.destination, f.departure_time,
           CAST(trunc((epoch_us(f.departure_time) - epoch_us(TIMESTAMPTZ '2025-12-01 12:00:00+00')) / 86400000000.0) AS INTEGER) AS days_until_departure
    FROM seats s JOIN flights f ON f.flight_id = s.flight_id
    WHERE f.departure_time > TIMESTAMPTZ '2025-12-01 12:00:00+00'
)
SELECT CAST(count(*) AS BIGINT) AS total_seats,
       CAST(sum(CASE WHEN is_available THEN 1 ELSE 0 END) AS BIGINT) AS available,
       CAST(sum(CASE WHEN is_booked THEN 1 ELSE 0 END) AS BIGINT) AS booked,
       CAST(CASE WHEN count(*) > 0 THEN ((sum(CASE WHEN is_booked THEN 1 ELSE 0 END) * 20000 + count(*)) // (2 * count(*))) / 100.0 END AS DECIMAL(10,2)) AS utilization
FROM inventory
