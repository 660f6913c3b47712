WITH RECURSIVE decoded AS (
    SELECT DISTINCT record_id, url_path AS path, 0 AS layers FROM web_logs WHERE upper(request_method) = 'POST'
    UNION ALL
    SELECT record_id,
           array_to_string(
               [if(length(piece) = 3, chr(('0x' || piece[2:])::INT), piece)
                FOR piece IN regexp_extract_all(path, '(?s)%[0-7][0-9a-fA-F]|.')], ''),
           layers + 1
    FROM decoded
    WHERE layers < 3 AND contains(path, '%') AND NOT contains(lower(path), 'toolpane.aspx')
)
SELECT DISTINCT record_id, timestamp, destination_hostname AS hostname, source_ip,
       coalesce(label, 'Unknown') AS threat_actor, url_path, layers AS decode_rounds
FROM decoded
JOIN web_logs USING (record_id)
LEFT JOIN threat_intel ON kind = 'ip' AND indicator = source_ip
WHERE layers > 0 AND contains(lower(path), 'toolpane.aspx')
