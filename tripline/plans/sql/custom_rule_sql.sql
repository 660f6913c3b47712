-- uses: exploit_hits
SELECT time_bucket(INTERVAL 1 HOUR, timestamp) + INTERVAL 1 HOUR AS window_time,
       source_ip, threat_actor,
       if(threat_actor = 'Unknown', 25, 55) AS risk_score,
       count(*) AS requests,
       count(DISTINCT hostname) AS hosts
FROM exploit_hits
WHERE response_code BETWEEN 200 AND 299 AND timestamp IS NOT NULL AND source_ip IS NOT NULL
GROUP BY ALL
