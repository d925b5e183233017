-- Quote per BOOK request with a non-empty seat list: distinct free matching seats at the class fares.
WITH req AS (
    SELECT DISTINCT ON (request_id) request_id, flight_id, seat_numbers FROM booking_requests
    WHERE action = 'BOOK' AND len(seat_numbers) > 0
),
wanted AS (SELECT DISTINCT request_id, flight_id, unnest(seat_numbers) AS seat_number FROM req),
matched AS (
    SELECT DISTINCT w.request_id, s.seat_id, CASE WHEN s.seat_class = 'BUSINESS' THEN 1000000 ELSE 500000 END AS cents
    FROM wanted w JOIN seats s ON s.flight_id = w.flight_id AND s.seat_number = w.seat_number AND s.is_available
)
SELECT r.request_id, CAST(count(m.seat_id) AS BIGINT) AS quoted_seats,
       CAST(coalesce(sum(m.cents), 0) / 100.0 AS DECIMAL(20,2)) AS quote, len(r.seat_numbers) > 1 AS is_batch
FROM req r LEFT JOIN matched m ON m.request_id = r.request_id
GROUP BY r.request_id, r.seat_numbers
