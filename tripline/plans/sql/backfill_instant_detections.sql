-- uses: exploit_hits
SELECT record_id,
       timestamp AS event_time,
       (timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS detection_time,
       hostname, source_ip, threat_actor,
       if(threat_actor = 'Unknown', 25, 55) AS risk_score,
       url_path, query_string, referer,
       '{"webshells": [], "suspicious_paths": [], "c2_indicators": [], "key_theft": false}' AS ioc_context
FROM exploit_hits
