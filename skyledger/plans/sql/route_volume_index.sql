-- Flights of each top route as a percentage of the busiest top route.
WITH facts AS (
    SELECT i.booking_item_id, i.booking_id, b.customer_id, s.flight_id, i.seat_id, i.price,
           CAST(round(i.price * 100) AS BIGINT) AS cents,
           b.status = 'CONFIRMED' AS is_active,
           b.status = 'CANCELLED' AS is_cancelled,
           CAST(timezone('UTC', b.booked_at) AS DATE) AS booking_date,
           CAST(hour(timezone('UTC', b.booked_at)) AS INTEGER) AS booking_hour,
           CAST(trunc((epoch_us(f.departure_time) - epoch_us(b.booked_at)) / 86400000000.0) AS INTEGER) AS lead_days,
           s.seat_class, f.flight_number, f.origin, f.destination,
           CAST(timezone('UTC', f.departure_time) AS DATE) AS departure_date
    FROM booking_items i
    JOIN bookings b ON b.booking_id = i.booking_id
    JOIN customers c ON c.customer_id = b.customer_id
    JOIN seats s ON s.seat_id = i.seat_id
    JOIN flights f ON f.flight_id = s.flight_id
),
routes AS (
    SELECT origin, destination, count(*) AS total_flights FROM flights
    WHERE origin <> 'Unknown' AND destination <> 'Unknown' AND flight_number <> 'UNK000'
    GROUP BY origin, destination
),
sold AS (
    SELECT origin, destination, count(DISTINCT booking_id) AS total_bookings, sum(price) AS total_revenue
    FROM facts WHERE is_active AND flight_number <> 'UNK000' GROUP BY origin, destination
),
top AS (
    SELECT substr(r.origin, 1, 3) || '-' || substr(r.destination, 1, 3) AS route_code, r.origin, r.destination,
           CAST(r.total_flights AS BIGINT) AS total_flights,
           CAST(coalesce(s.total_bookings, 0) AS BIGINT) AS total_bookings,
           CAST(coalesce(s.total_revenue, 0) AS DECIMAL(20,2)) AS total_revenue
    FROM routes r LEFT JOIN sold s ON s.origin = r.origin AND s.destination = r.destination
    ORDER BY total_flights DESC, total_revenue DESC, r.origin, r.destination
    LIMIT 10
)
SELECT route_code, origin, destination, total_flights,
       CAST(total_flights AS DOUBLE) * 100 / greatest(max(total_flights) OVER (), 1) AS volume_pct
FROM top
