-- Cancel requests in order: the first cancel of a booking that is not yet cancelled wins, others change nothing.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM booking_requests WHERE action = 'CANCEL'),
firsts AS (
    SELECT r.booking_id, arg_min(r.request_id, (r.requested_at, r.request_id)) AS winner
    FROM req r JOIN bookings b ON b.booking_id = r.booking_id
    WHERE b.status <> 'CANCELLED'
    GROUP BY r.booking_id
)
SELECT r.request_id,
       CASE WHEN r.booking_id IS NULL THEN 'INVALID_REQUEST' WHEN f.winner = r.request_id THEN 'CANCELLED' ELSE 'NO_OP' END AS outcome
FROM req r LEFT JOIN firsts f ON f.booking_id = r.booking_id
