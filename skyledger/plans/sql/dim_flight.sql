-- Flight dimension: rounded duration, UTC departure hour, ISO weekday and weekend flag, plus the placeholder.
SELECT flight_id, flight_number, origin, destination, departure_time, arrival_time,
       CAST(round((epoch_us(arrival_time) - epoch_us(departure_time)) / 60000000.0) AS INTEGER) AS flight_duration_minutes,
       CAST(hour(timezone('UTC', departure_time)) AS INTEGER) AS departure_hour,
       CAST(isodow(timezone('UTC', departure_time)) AS INTEGER) AS departure_day_of_week,
       isodow(timezone('UTC', departure_time)) >= 6 AS is_weekend_flight
FROM flights
UNION ALL
SELECT -1, 'UNK000', 'Unknown', 'Unknown', TIMESTAMPTZ '1970-01-01 00:00:00+00', TIMESTAMPTZ '1970-01-01 00:00:00+00', 0, NULL, NULL, NULL
