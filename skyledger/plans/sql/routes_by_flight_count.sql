-- Five routes with the most flights; the placeholder route holds the placeholder flight.
WITH f AS (SELECT origin, destination FROM flights UNION ALL SELECT 'Unknown', 'Unknown')
SELECT CASE WHEN origin = 'Unknown' AND destination = 'Unknown' THEN 'UNK-UNK'
            ELSE substr(origin, 1, 3) || '-' || substr(destination, 1, 3) END AS route_code,
       origin, destination, CAST(count(*) AS BIGINT) AS total_flights
FROM f GROUP BY origin, destination
ORDER BY total_flights DESC, origin, destination
LIMIT 5
