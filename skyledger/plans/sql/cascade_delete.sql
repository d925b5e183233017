-- Deletes the bookings the feed deletes, then flights departing before 2025-01-08 unless still referenced.
WITH bk AS (SELECT DISTINCT booking_id FROM booking_changes WHERE op = 'D' AND booking_id IS NOT NULL),
fk AS (SELECT flight_id FROM flights WHERE departure_time < TIMESTAMPTZ '2025-01-08 00:00:00+00'),
rest_b AS (SELECT * FROM bookings WHERE booking_id NOT IN (SELECT booking_id FROM bk)),
rest_i AS (SELECT * FROM booking_items WHERE booking_id NOT IN (SELECT booking_id FROM bk)),
blocked AS (
    SELECT flight_id FROM rest_b
    UNION SELECT s.flight_id FROM rest_i i JOIN seats s ON s.seat_id = i.seat_id
),
gone AS (SELECT flight_id FROM fk WHERE flight_id NOT IN (SELECT flight_id FROM blocked WHERE flight_id IS NOT NULL))
SELECT 'bookings' AS table_name, bk.booking_id AS key_id,
       bk.booking_id IN (SELECT booking_id FROM bookings) AS deleted,
       CAST((SELECT count(*) FROM booking_items i WHERE i.booking_id = bk.booking_id
             AND bk.booking_id IN (SELECT booking_id FROM bookings)) AS BIGINT) AS child_rows_removed
FROM bk
UNION ALL
SELECT 'flights', fk.flight_id, fk.flight_id IN (SELECT flight_id FROM gone),
       CAST(CASE WHEN fk.flight_id IN (SELECT flight_id FROM gone)
                 THEN (SELECT count(*) FROM seats s WHERE s.flight_id = fk.flight_id) ELSE 0 END AS BIGINT)
FROM fk
