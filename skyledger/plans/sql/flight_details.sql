-- Details of every flight named by a booking request.
SELECT flight_id, flight_number, origin, destination, departure_time, arrival_time FROM flights
WHERE flight_id IN (SELECT flight_id FROM booking_requests WHERE flight_id IS NOT NULL)
