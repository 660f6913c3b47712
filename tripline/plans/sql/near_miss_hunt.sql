-- uses: hits
SELECT * REPLACE (list_sort(untidy_fields) AS untidy_fields)
FROM (
    SELECT 'exploit' AS signal, record_id, timestamp, destination_hostname AS hostname, source_ip AS indicator,
           ['request_method'] AS untidy_fields
    FROM web_logs
    WHERE trim(request_method, ' ') ILIKE 'post' AND url_path ILIKE '%toolpane.aspx%'
    UNION ALL
    SELECT 'webshell', record_id, timestamp, hostname, file_name,
           list_where(['action', 'file_name', 'file_hash'],
                      [action != 'create',
                       coalesce((trim(file_name, ' ') ILIKE '%spinstall%.aspx' OR trim(file_name, ' ') ILIKE 'xxx.aspx')
                                AND NOT (file_name LIKE '%spinstall%.aspx' OR file_name = 'xxx.aspx'), false),
                       coalesce(lower(trim(file_hash, ' ')) IN (SELECT indicator FROM threat_intel WHERE kind = 'hash')
                                AND file_hash != lower(trim(file_hash, ' ')), false)])
    FROM file_events
    WHERE trim(action, ' ') ILIKE 'create'
      AND (trim(file_name, ' ') ILIKE '%spinstall%.aspx'
           OR trim(file_name, ' ') ILIKE 'xxx.aspx'
           OR lower(trim(file_hash, ' ')) IN (SELECT indicator FROM threat_intel WHERE kind = 'hash'))
    UNION ALL
    SELECT 'key_theft', record_id, timestamp, hostname, command_line,
           list_where(['command_line', 'process_name'],
                      [regexp_matches(command_line, '(?i)(machine|validation|decryption)key')
                           OR NOT regexp_matches(command_line, '(?s)aspnet.regiis'),
                       coalesce(trim(process_name, ' ') ILIKE 'powershell.exe' AND process_name != 'powershell.exe'
                                AND regexp_matches(command_line, '(?is)aspnet.regiis'), false)])
    FROM process_events
    WHERE regexp_matches(command_line, '(?i)(machine|validation|decryption)key')
       OR trim(process_name, ' ') ILIKE 'powershell.exe' AND regexp_matches(command_line, '(?is)aspnet.regiis')
    UNION ALL
    SELECT 'c2', record_id, timestamp, hostname, remote_address,
           list_where(['direction', 'protocol', 'remote_address'],
                      [uploaded AND direction != 'outbound', uploaded AND protocol != 'tcp', tunnelled])
    FROM (
        SELECT *,
               EXISTS (FROM threat_intel
                       WHERE kind = 'domain' AND ends_with(lower(trim(remote_address, ' ')), '.' || indicator)
               ) AS tunnelled,
               coalesce(trim(protocol, ' ') ILIKE 'tcp' AND trim(direction, ' ') ILIKE 'outbound'
                        AND bytes_sent > 1000000, false) AS uploaded
        FROM network_connections
    )
    WHERE tunnelled OR uploaded
)
ANTI JOIN hits USING (signal, record_id)
