-- Available and total seats per flight and seat class, for flights present in flights.
SELECT s.flight_id, f.flight_number, s.seat_class,
       CAST(count(*) FILTER (WHERE s.is_available) AS BIGINT) AS available_seats, CAST(count(*) AS BIGINT) AS total_seats
FROM seats s JOIN flights f ON f.flight_id = s.flight_id
GROUP BY s.flight_id, f.flight_number, s.seat_class
