-- Bookings against their copy (the snapshot with the change feed applied): counts and key differences.
WITH latest_b AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY seq DESC) AS rn FROM booking_changes
    ) WHERE rn = 1
),
cur_bookings AS (
    SELECT booking_id, booking_reference, customer_id, flight_id, total_price, booked_at, status FROM bookings
    WHERE booking_id NOT IN (SELECT booking_id FROM latest_b)
    UNION ALL
    SELECT booking_id, booking_reference, customer_id, flight_id, total_price, booked_at, status FROM latest_b WHERE op IN ('I', 'U')
),
j AS (
    SELECT s.booking_id AS sk, c.booking_id AS ck,
           (s.booking_reference, s.customer_id, s.flight_id, s.total_price, s.booked_at, s.status)
           IS DISTINCT FROM (c.booking_reference, c.customer_id, c.flight_id, c.total_price, c.booked_at, c.status) AS differs
    FROM bookings s FULL JOIN cur_bookings c ON c.booking_id = s.booking_id
)
SELECT 'bookings' AS table_name, CAST(count(sk) AS BIGINT) AS source_rows, CAST(count(ck) AS BIGINT) AS copy_rows,
       CAST(count(*) FILTER (WHERE ck IS NULL) AS BIGINT) AS missing_keys,
       CAST(count(*) FILTER (WHERE sk IS NULL) AS BIGINT) AS extra_keys,
       CAST(count(*) FILTER (WHERE sk IS NOT NULL AND ck IS NOT NULL AND differs) AS BIGINT) AS changed_keys,
       count(*) FILTER (WHERE ck IS NULL OR sk IS NULL OR differs) = 0 AS in_sync
FROM j
