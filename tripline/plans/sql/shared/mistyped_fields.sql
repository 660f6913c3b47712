-- uses: message_fields
SELECT topic, message_id, name
FROM message_fields
WHERE json_type <> 'NULL'
  AND CASE
      WHEN topic <> 'attack-chains' AND name = 'timestamp'
        OR topic = 'attack-chains' AND name IN ('window_time', 'detection_time', 'earliest_activity', 'latest_activity')
      THEN NOT regexp_matches(text, 'T.*(Z|[+-]\d\d(:?\d\d)?)$') OR try_cast(text AS TIMESTAMPTZ) IS NULL
      WHEN topic = 'web-logs' AND name = 'response_code'
        OR topic = 'process-events' AND name IN ('process_id', 'parent_process_id')
        OR topic = 'file-events' AND name = 'process_id'
        OR topic = 'network-connections' AND name IN ('process_id', 'local_port', 'remote_port')
        OR topic = 'attack-chains' AND name = 'risk_score'
      THEN json_type NOT LIKE '%BIGINT' OR try_cast(text AS INT) IS NULL
      WHEN topic = 'web-logs' AND name = 'response_size'
        OR topic = 'file-events' AND name = 'file_size'
        OR topic = 'network-connections' AND name IN ('bytes_sent', 'bytes_received')
        OR topic = 'attack-chains'
           AND name IN ('exploit_count', 'webshell_count', 'key_theft_count', 'c2_count', 'total_events')
      THEN json_type NOT LIKE '%BIGINT' OR try_cast(text AS BIGINT) IS NULL
  END
