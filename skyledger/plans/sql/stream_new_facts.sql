-- Inserted items joined to their booking's latest insert, with a known customer (or an inserted one) and an existing seat and flight.
WITH items AS (SELECT DISTINCT ON (booking_item_id) booking_item_id, booking_id, seat_id, price FROM item_changes WHERE op = 'I'),
ins AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY seq DESC) AS rn
                   FROM booking_changes WHERE op = 'I') WHERE rn = 1
),
people AS (SELECT customer_id FROM customers UNION SELECT customer_id FROM customer_changes WHERE op = 'I')
SELECT i.booking_item_id, i.booking_id, b.customer_id, s.flight_id, i.seat_id, i.price, b.booked_at,
       CAST(trunc((epoch_us(f.departure_time) - epoch_us(b.booked_at)) / 86400000000.0) AS INTEGER) AS booking_to_departure_days
FROM items i JOIN ins b ON b.booking_id = i.booking_id
JOIN people p ON p.customer_id = b.customer_id
JOIN seats s ON s.seat_id = i.seat_id JOIN flights f ON f.flight_id = s.flight_id
