-- One row over distinct log rows: requests, successes, failures, error rate and mean time (half to even), band.
WITH l AS (SELECT DISTINCT * FROM request_log),
g AS (SELECT count(*) AS n, count(*) FILTER (WHERE success) AS ok, count(*) FILTER (WHERE NOT success) AS bad, sum(elapsed) AS ms FROM l),
r AS (
    SELECT *, CAST(CASE WHEN n > 0 THEN round_even(CAST(bad AS DECIMAL(38,10)) * 100 / n, 2) ELSE 0 END AS DECIMAL(10,2)) AS rate,
           CAST(CASE WHEN n > 0 THEN round_even(CAST(ms AS DECIMAL(38,10)) / n, 2) END AS DECIMAL(20,2)) AS mean
    FROM g
)
SELECT CAST(n AS BIGINT) AS total_requests, CAST(ok AS BIGINT) AS successful, CAST(bad AS BIGINT) AS failed,
       rate AS error_rate_pct, mean AS avg_response_ms,
       CASE WHEN rate > 5 THEN 'Red' WHEN rate > 1 THEN 'Yellow' ELSE 'Green' END AS error_band
FROM r
