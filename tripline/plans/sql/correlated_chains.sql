-- uses: timed_hits, chain_activity_span
WITH evidence AS (
    SELECT window_time, hostname, source_ip,
           [if(regexp_matches(file_name, '(?i)(spinstall\p{Nd}*|xxx)\.aspx'), file_name, NULL),
            i.label || ' (hash: ' || file_hash[:8] || '...)'] AS shells,
           if(EXISTS (FROM threat_intel d WHERE d.kind = 'domain' AND contains(remote_address, d.indicator)),
              remote_address, NULL) AS tunnel,
           contains(lower(file_name), 'debug_dev.js')
               OR regexp_matches(command_line, 'MachineKey|ValidationKey|DecryptionKey') AS key_theft
    FROM timed_hits
    LEFT JOIN threat_intel i ON i.kind = 'hash' AND i.indicator = lower(file_hash)
), merged AS (
    SELECT window_time, hostname,
           list_sort(list_distinct(list(source_ip))) AS sources,
           list_sort(list_distinct(flatten(list(shells)))) AS shells,
           list_sort(list_distinct(list(tunnel))) AS tunnels,
           coalesce(bool_or(key_theft), false) AS key_theft
    FROM evidence
    GROUP BY window_time, hostname
)
SELECT c.* EXCLUDE (earliest_activity, latest_activity, total_events, affected_processes),
       TIMESTAMPTZ '2025-02-01 00:00:00+00' AS detection_time,
       array_to_string(sources[:2], ',') AS source_ips,
       printf('{"webshells": [%s], "suspicious_paths": [], "c2_indicators": [%s], "key_theft": %s}',
              array_to_string([to_json(item)::VARCHAR FOR item IN shells], ', '),
              array_to_string([to_json(item)::VARCHAR FOR item IN tunnels], ', '),
              key_theft::VARCHAR) AS ioc_context
FROM chain_activity_span c
JOIN merged m ON m.window_time = c.window_time AND m.hostname IS NOT DISTINCT FROM c.hostname
