-- Bookings per status.
SELECT status, CAST(count(*) AS BIGINT) AS count FROM bookings GROUP BY status
