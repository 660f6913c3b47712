-- uses: exploit_hits
WITH spaced AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY source_ip ORDER BY timestamp) + INTERVAL 15 MINUTE AS opens
    FROM exploit_hits
    WHERE source_ip IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source_ip ORDER BY timestamp) AS number FROM spaced
)
SELECT source_ip, min(timestamp) AS started_at, max(timestamp) AS ended_at, threat_actor,
       count(*) AS requests, count(DISTINCT hostname) AS hosts
FROM numbered
GROUP BY source_ip, threat_actor, number
