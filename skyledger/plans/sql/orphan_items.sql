-- Source items whose booking is missing, whose booking's customer is NULL or unknown, or whose seat is missing.
SELECT 'orphan_items' AS issue_type, CAST(count(*) AS BIGINT) AS issue_count
FROM booking_items i
LEFT JOIN bookings b ON b.booking_id = i.booking_id
LEFT JOIN customers c ON c.customer_id = b.customer_id
LEFT JOIN seats s ON s.seat_id = i.seat_id
WHERE b.booking_id IS NULL OR c.customer_id IS NULL OR s.seat_id IS NULL
