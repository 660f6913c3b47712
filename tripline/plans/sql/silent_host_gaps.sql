WITH arrivals AS (
    SELECT 'web_logs' AS log_name, destination_hostname AS hostname, arrived_at FROM web_logs
    UNION SELECT 'process_events', hostname, arrived_at FROM process_events
    UNION SELECT 'file_events', hostname, arrived_at FROM file_events
    UNION SELECT 'network_connections', hostname, arrived_at FROM network_connections
), pauses AS (
    SELECT log_name, hostname, arrived_at AS silent_from,
           lead(arrived_at) OVER (PARTITION BY log_name, hostname ORDER BY arrived_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, max(arrived_at) OVER (PARTITION BY log_name))) - epoch_us(arrived_at) AS micros
    FROM arrivals
)
SELECT * EXCLUDE (micros), micros // 1000000 AS silent_seconds
FROM pauses
WHERE hostname IS NOT NULL AND micros > 43200000000
