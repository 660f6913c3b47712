-- uses: merge_intel_updates
WITH observed AS (
    SELECT 'web_logs' AS log_name, 'ip' AS kind, lower(source_ip) AS text, record_id, timestamp,
           destination_hostname AS hostname
    FROM web_logs
    UNION ALL
    SELECT 'file_events', 'hash', lower(file_hash), record_id, timestamp, hostname FROM file_events
    UNION ALL
    SELECT 'process_events', 'hash', lower(process_hash), record_id, timestamp, hostname FROM process_events
    UNION ALL
    SELECT 'network_connections', unnest(['ip', 'domain']), lower(remote_address), record_id, timestamp, hostname
    FROM network_connections
), matches AS (
    SELECT * FROM observed JOIN merge_intel_updates USING (kind) WHERE text = lower(indicator)
    UNION ALL
    SELECT * FROM observed JOIN merge_intel_updates USING (kind)
    WHERE kind = 'domain' AND ends_with(text, '.' || lower(indicator))
)
SELECT indicator, log_name, kind, label,
       indicator NOT IN (SELECT indicator FROM threat_intel) AS is_new,
       count(DISTINCT record_id) AS sightings,
       count(DISTINCT hostname) AS hosts,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen
FROM matches
GROUP BY indicator, log_name, kind, label
