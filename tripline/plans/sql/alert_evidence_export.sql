-- uses: correlated_alerts, hits
WITH records AS (
    SELECT 'web_logs' AS log_name, 'exploit' AS signal, record_id, destination_hostname AS hostname, timestamp
    FROM web_logs
    UNION SELECT 'process_events', 'key_theft', record_id, hostname, timestamp FROM process_events
    UNION SELECT 'file_events', 'webshell', record_id, hostname, timestamp FROM file_events
    UNION SELECT 'network_connections', 'c2', record_id, hostname, timestamp FROM network_connections
)
SELECT log_name, record_id, hostname, timestamp,
       bool_or(EXISTS (FROM hits WHERE hits.signal = records.signal AND hits.record_id = records.record_id)) AS is_hit,
       count(*) AS alerts,
       first(detection_window ORDER BY priority, detection_window) AS detection_window,
       min(priority) AS priority
FROM records
JOIN correlated_alerts USING (hostname)
WHERE timestamp >= detection_window - INTERVAL 16 MINUTE AND timestamp < detection_window + INTERVAL 15 MINUTE
GROUP BY log_name, record_id, hostname, timestamp
