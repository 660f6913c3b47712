-- uses: exploit_detections
SELECT window_time, hostname,
       threat_actors[1] AS threat_actor,
       if(threat_actor = 'Unknown', 25, 55) AS risk_score,
       exploit_attempts AS exploit_count,
       0::BIGINT AS webshell_count,
       0::BIGINT AS key_theft_count,
       0::BIGINT AS c2_count,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS detection_time,
       array_to_string(exploit_source_ips[:2], ',') AS source_ips,
       '{"webshells": [], "suspicious_paths": [], "c2_indicators": [], "key_theft": false}' AS ioc_context
FROM exploit_detections
