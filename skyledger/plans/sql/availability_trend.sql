-- Reconstructed daily snapshots at 12:00 UTC from 2025-11-01 to 2025-12-01: seats booked by a CONFIRMED booking made by then.
WITH days AS (SELECT CAST(d AS DATE) AS snapshot_date, CAST(d AS TIMESTAMP) + INTERVAL 12 HOUR AS t
              FROM generate_series(DATE '2025-11-01', DATE '2025-12-01', INTERVAL 1 DAY) g(d)),
held AS (SELECT i.seat_id, min(b.booked_at) AS since FROM booking_items i JOIN bookings b ON b.booking_id = i.booking_id
         WHERE b.status = 'CONFIRMED' GROUP BY i.seat_id),
snap AS (
    SELECT d.snapshot_date, coalesce(h.since <= timezone('UTC', d.t), false) AS booked
    FROM days d JOIN flights f ON f.departure_time > timezone('UTC', d.t)
    JOIN seats s ON s.flight_id = f.flight_id LEFT JOIN held h ON h.seat_id = s.seat_id
)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS total_seats_tracked,
       CAST(count(*) FILTER (WHERE NOT booked) AS BIGINT) AS available_seats,
       CAST(count(*) FILTER (WHERE booked) AS BIGINT) AS booked_seats,
       CAST(((count(*) FILTER (WHERE booked) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS occupancy_rate_pct
FROM snap GROUP BY snapshot_date ORDER BY snapshot_date
