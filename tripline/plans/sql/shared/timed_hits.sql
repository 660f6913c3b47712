-- uses: hits
SELECT *,
       time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_time,
       CASE signal WHEN 'exploit' THEN 25 WHEN 'webshell' THEN 20 WHEN 'key_theft' THEN 15 ELSE 10 END AS signal_points,
       if(threat_actor <> 'Unknown', 30, 0) AS actor_points
FROM hits
WHERE timestamp IS NOT NULL
