WITH events AS (
    SELECT 'file_events' AS log_name, record_id, file_path, file_hash FROM file_events
    UNION ALL BY NAME
    SELECT 'process_events' AS log_name, record_id, command_line FROM process_events
    UNION ALL BY NAME
    SELECT 'network_connections' AS log_name, record_id, remote_address FROM network_connections
), found AS (
    SELECT log_name, record_id,
           if(regexp_matches(file_path, '(?i)spinstall\p{Nd}*\.aspx'), [file_path], [])
               || if(contains(lower(file_path), 'xxx.aspx'), [file_path], [])
               || if(label IS NULL, [], [label || ' (hash: ' || file_hash[:8] || '...)']) AS webshells,
           if(EXISTS (FROM threat_intel d WHERE d.kind = 'domain' AND contains(remote_address, d.indicator)),
              [remote_address], []) AS c2_indicators,
           coalesce(contains(lower(file_path), 'debug_dev.js')
                    OR regexp_matches(command_line, 'MachineKey|ValidationKey|DecryptionKey'), false) AS key_theft
    FROM events
    LEFT JOIN threat_intel ON kind = 'hash' AND indicator = lower(file_hash)
)
SELECT *,
       printf('{"webshells": [%s], "suspicious_paths": [], "c2_indicators": [%s], "key_theft": %s}',
              array_to_string([to_json(item)::VARCHAR FOR item IN webshells], ', '),
              array_to_string([to_json(item)::VARCHAR FOR item IN c2_indicators], ', '),
              key_theft::VARCHAR) AS ioc_context
FROM found
