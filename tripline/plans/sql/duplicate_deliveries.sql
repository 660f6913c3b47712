WITH deliveries AS (
    SELECT 'web_logs' AS log_name, * FROM web_logs
    UNION ALL BY NAME SELECT 'process_events' AS log_name, * FROM process_events
    UNION ALL BY NAME SELECT 'file_events' AS log_name, * FROM file_events
    UNION ALL BY NAME SELECT 'network_connections' AS log_name, * FROM network_connections
), distinct_events AS (
    SELECT * EXCLUDE (record_id, arrived_at),
           count(*) AS copies,
           count(DISTINCT record_id) AS records,
           min(arrived_at) AS first_arrival,
           max(arrived_at) AS last_arrival
    FROM deliveries
    GROUP BY ALL
)
SELECT log_name,
       (first_arrival AT TIME ZONE 'UTC')::DATE AS arrival_date,
       count(*) AS events,
       sum(copies - records)::BIGINT AS redelivered,
       sum(records - 1)::BIGINT AS resent,
       max(epoch_us(last_arrival) - epoch_us(first_arrival)) // 1000000 AS longest_repeat_seconds
FROM distinct_events
GROUP BY ALL
