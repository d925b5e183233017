-- Bookings whose stored total differs from the sum of their items.
SELECT b.booking_id, b.customer_id, b.status, b.total_price, CAST(coalesce(sum(i.price), 0) AS DECIMAL(20,2)) AS items_total,
       CAST(b.total_price - coalesce(sum(i.price), 0) AS DECIMAL(20,2)) AS difference
FROM bookings b LEFT JOIN booking_items i ON i.booking_id = b.booking_id
GROUP BY b.booking_id, b.customer_id, b.status, b.total_price
HAVING b.total_price != coalesce(sum(i.price), 0)
