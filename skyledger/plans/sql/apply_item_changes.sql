-- Booking items with the change feed applied: per item the highest seq wins, deletes remove.
WITH latest_i AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY booking_item_id ORDER BY seq DESC) AS rn FROM item_changes
    ) WHERE rn = 1
),
cur_items AS (
    SELECT booking_item_id, booking_id, seat_id, price FROM booking_items
    WHERE booking_item_id NOT IN (SELECT booking_item_id FROM latest_i)
    UNION ALL
    SELECT booking_item_id, booking_id, seat_id, price FROM latest_i WHERE op IN ('I', 'U')
)
SELECT * FROM cur_items
