-- All seats at their stored price in natural order.
SELECT seat_id, flight_id, seat_number, seat_class, price, is_available FROM seats
ORDER BY flight_id, length(seat_number), seat_number, seat_id
