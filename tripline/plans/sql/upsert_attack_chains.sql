-- uses: correlated_chains, exploit_hits, webshell_hits, key_theft_hits, c2_hits
WITH loads AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_time, hostname,
           if(arrived_at < TIMESTAMPTZ '2025-01-28 00:00:30+00', 1, 2) AS number
    FROM (
        SELECT timestamp, hostname, arrived_at FROM exploit_hits
        UNION ALL SELECT timestamp, hostname, arrived_at FROM webshell_hits
        UNION ALL SELECT timestamp, hostname, arrived_at FROM key_theft_hits
        UNION ALL SELECT timestamp, hostname, arrived_at FROM c2_hits
    )
)
SELECT c.* EXCLUDE (detection_time, ioc_context), min(number) AS first_load, max(number) AS last_load
FROM correlated_chains c
JOIN loads l ON l.window_time = c.window_time AND l.hostname IS NOT DISTINCT FROM c.hostname
GROUP BY ALL
