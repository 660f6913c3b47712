-- uses: streamed_exploits
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_time,
       hostname,
       coalesce(min(nullif(threat_actor, 'Unknown')), 'Unknown') AS threat_actor,
       if(bool_or(threat_actor <> 'Unknown'), 55, 25) AS risk_score,
       count(*) AS exploit_count,
       0::BIGINT AS webshell_count,
       0::BIGINT AS key_theft_count,
       0::BIGINT AS c2_count,
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS detection_time,
       array_to_string(list_sort(list_distinct(list(source_ip)))[:2], ',') AS source_ips,
       '{"webshells": [], "suspicious_paths": [], "c2_indicators": [], "key_theft": false}' AS ioc_context
FROM streamed_exploits
WHERE timestamp IS NOT NULL
GROUP BY 1, 2
