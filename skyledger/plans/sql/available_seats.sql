-- Free seats at the fixed class fare.
SELECT seat_id, flight_id, seat_number, seat_class,
       CAST(CASE WHEN seat_class = 'BUSINESS' THEN 10000.00 ELSE 5000.00 END AS DECIMAL(10,2)) AS price
FROM seats WHERE is_available
ORDER BY flight_id, seat_number, seat_id
