-- Confirmed bookings per UTC booking day: count, sum and 6-place mean of the totals callers sent.
SELECT CAST(timezone('UTC', booked_at) AS DATE) AS booking_day,
       CAST(count(*) AS BIGINT) AS bookings,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue,
       CAST(((2 * sum(CAST(round(total_price * 100) AS BIGINT)) * 10000 + count(*)) // (2 * count(*))) / 1000000.0 AS DECIMAL(20,6)) AS avg_booking_value
FROM bookings WHERE status = 'CONFIRMED'
GROUP BY 1 ORDER BY 1 DESC
