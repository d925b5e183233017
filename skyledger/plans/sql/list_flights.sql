-- Every flight with number, cities and departure, by id.
SELECT flight_id, flight_number, origin, destination, departure_time FROM flights ORDER BY flight_id
