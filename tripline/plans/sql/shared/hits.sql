-- uses: exploit_hits, webshell_hits, key_theft_hits, c2_hits
SELECT 'exploit' AS signal, record_id, timestamp, hostname, source_ip AS indicator, source_ip, threat_actor
FROM exploit_hits
UNION ALL BY NAME
SELECT 'webshell' AS signal, record_id, timestamp, hostname, file_name AS indicator, process_name, file_name, file_hash
FROM webshell_hits
UNION ALL BY NAME
SELECT 'key_theft' AS signal, record_id, timestamp, hostname, command_line AS indicator, process_name, command_line
FROM key_theft_hits
UNION ALL BY NAME
SELECT 'c2' AS signal, record_id, timestamp, hostname, remote_address AS indicator, process_name, remote_address
FROM c2_hits
