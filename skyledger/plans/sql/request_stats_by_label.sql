-- Per label over distinct log rows: samples, errors, shares, mean, extremes, nearest-rank percentiles, throughput.
WITH l AS (SELECT DISTINCT * FROM request_log)
SELECT label, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS errors,
       CAST(((count(*) FILTER (WHERE NOT success) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS error_pct,
       CAST(((2 * sum(elapsed) * 100 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(20,2)) AS mean_ms,
       CAST(min(elapsed) AS INTEGER) AS min_ms, CAST(max(elapsed) AS INTEGER) AS max_ms,
       CAST(quantile_disc(elapsed, 0.5) AS INTEGER) AS p50_ms,
       CAST(quantile_disc(elapsed, 0.9) AS INTEGER) AS p90_ms,
       CAST(quantile_disc(elapsed, 0.95) AS INTEGER) AS p95_ms,
       CAST(quantile_disc(elapsed, 0.99) AS INTEGER) AS p99_ms,
       CASE WHEN max(timeStamp + elapsed) > min(timeStamp)
            THEN CAST(count(*) AS DOUBLE) / (CAST(max(timeStamp + elapsed) - min(timeStamp) AS DOUBLE) / 1000.0) END AS throughput_per_s
FROM l GROUP BY label
