-- Seat dimension: window and aisle flags and the leading row digits, plus the placeholder seat.
SELECT seat_id, seat_number, seat_class,
       right(seat_number, 1) IN ('A', 'F') AS is_window_seat,
       right(seat_number, 1) IN ('C', 'D') AS is_aisle_seat,
       CAST(nullif(regexp_extract(seat_number, '^[0-9]+', 0), '') AS INTEGER) AS seat_row
FROM seats
UNION ALL
SELECT -1, 'UNK', 'ECONOMY', false, false, 0
