-- uses: exploit_hits
WITH hours AS (
    SELECT destination_hostname AS hostname,
           time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR AS window_time,
           count(DISTINCT record_id) AS requests,
           count(DISTINCT record_id) FILTER (record_id IN (SELECT record_id FROM exploit_hits)) AS exploit_requests
    FROM web_logs
    GROUP BY 1, 2
), baselines AS (
    SELECT h.*, sum(b.requests) AS total, 24 * sum(b.requests * b.requests) - total * total AS spread
    FROM hours h
    JOIN hours b
      ON b.hostname = h.hostname AND b.window_time < h.window_time AND b.window_time >= h.window_time - INTERVAL 24 HOUR
    GROUP BY h.hostname, h.window_time, h.requests, h.exploit_requests
)
SELECT * EXCLUDE (total, spread),
       total / 24 AS baseline_mean,
       sqrt(spread) / 24 AS baseline_stddev,
       (requests - baseline_mean) / greatest(baseline_stddev, 5) AS z_score
FROM baselines
WHERE 24 * requests - total > 360 AND (24 * requests - total) * (24 * requests - total) > 9 * spread
