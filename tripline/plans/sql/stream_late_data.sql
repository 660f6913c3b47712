-- uses: exploit_hits
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_time,
       hostname,
       count(*) AS exploit_attempts,
       count(DISTINCT source_ip) AS unique_exploit_ips
FROM exploit_hits
WHERE timestamp IS NOT NULL
  AND (arrived_at >= TIMESTAMPTZ '2025-01-28 00:00:30+00'
       AND window_time + INTERVAL 10 SECOND
           <= (SELECT max(timestamp) FROM web_logs WHERE arrived_at < TIMESTAMPTZ '2025-01-28 00:00:30+00')) IS NOT TRUE
GROUP BY ALL
