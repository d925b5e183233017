-- Distinct customers per (month of first active booking, month with any booking), with month offsets.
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
dated AS (SELECT customer_id, is_active, date_trunc('month', booking_date) AS m FROM facts
          WHERE booking_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-31'),
cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM dated WHERE is_active GROUP BY customer_id),
g AS (
    SELECT c.cohort_month, d.m AS booking_month, count(DISTINCT d.customer_id) AS n
    FROM dated d JOIN cohorts c ON c.customer_id = d.customer_id
    GROUP BY c.cohort_month, d.m
),
e AS (SELECT *, CAST((year(booking_month) - year(cohort_month)) * 12 + month(booking_month) - month(cohort_month) AS INTEGER) AS elapsed FROM g)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(booking_month AS DATE) AS booking_month, CAST(n AS BIGINT) AS active_customers,
       CAST(elapsed - 12 * trunc(elapsed / 12) AS INTEGER) AS months_since_first_booking, elapsed AS months_elapsed
FROM e ORDER BY cohort_month, booking_month
