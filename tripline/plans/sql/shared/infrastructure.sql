-- uses: exploit_hits, webshell_hits, c2_hits
SELECT DISTINCT node, hostname, time_bucket(INTERVAL 1 MINUTE, timestamp) AS minute
FROM (
    SELECT 'ip:' || source_ip AS node, hostname, timestamp FROM exploit_hits
    UNION ALL
    SELECT 'hash:' || lower(file_hash), hostname, timestamp FROM webshell_hits
    UNION ALL
    SELECT 'tunnel:' || remote_address, hostname, timestamp FROM c2_hits WHERE is_tunnel
)
WHERE node IS NOT NULL AND hostname IS NOT NULL AND timestamp IS NOT NULL
