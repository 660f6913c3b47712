-- uses: messages, mistyped_fields
SELECT message_id,
       arrived_at,
       try_cast(body ->> 'window_time' AS TIMESTAMPTZ) AS window_time,
       body ->> 'hostname' AS hostname,
       body ->> 'threat_actor' AS threat_actor,
       try_cast(body ->> 'risk_score' AS INT) AS risk_score,
       try_cast(body ->> 'exploit_count' AS BIGINT) AS exploit_count,
       try_cast(body ->> 'webshell_count' AS BIGINT) AS webshell_count,
       try_cast(body ->> 'key_theft_count' AS BIGINT) AS key_theft_count,
       try_cast(body ->> 'c2_count' AS BIGINT) AS c2_count,
       try_cast(body ->> 'detection_time' AS TIMESTAMPTZ) AS detection_time,
       body ->> 'source_ips' AS source_ips,
       body ->> 'ioc_context' AS ioc_context,
       body ->> 'source_ip' AS source_ip,
       body ->> 'url_path' AS url_path,
       body ->> 'query_string' AS query_string,
       body ->> 'referer' AS referer,
       try_cast(body ->> 'earliest_activity' AS TIMESTAMPTZ) AS earliest_activity,
       try_cast(body ->> 'latest_activity' AS TIMESTAMPTZ) AS latest_activity,
       try_cast(body ->> 'total_events' AS BIGINT) AS total_events,
       body ->> 'affected_processes' AS affected_processes,
       coalesce(window_time - INTERVAL 1 MICROSECOND, detection_time) AS chain_time,
       coalesce(names, []) AS mistyped
FROM messages
LEFT JOIN (SELECT topic, message_id, list(name) AS names FROM mistyped_fields GROUP BY ALL) USING (topic, message_id)
WHERE topic = 'attack-chains' AND body IS NOT NULL
