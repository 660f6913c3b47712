WITH pieces AS (
    SELECT DISTINCT record_id, hostname, remote_address, timestamp, bytes_sent
    FROM network_connections
    WHERE protocol = 'tcp' AND direction = 'outbound' AND bytes_sent BETWEEN 1 AND 1000000
      AND hostname || remote_address || timestamp IS NOT NULL
), hours AS (
    SELECT hostname, remote_address, (sum(bytes_sent) OVER trailing_hour)::BIGINT AS peak_bytes,
           timestamp AS peak_time, count(*) OVER trailing_hour AS pieces
    FROM pieces
    WINDOW trailing_hour AS (
        PARTITION BY hostname, remote_address ORDER BY epoch_us(timestamp) RANGE 3599999999 PRECEDING
    )
)
SELECT *
FROM hours
WHERE peak_bytes > 1000000
QUALIFY row_number() OVER (PARTITION BY hostname, remote_address ORDER BY peak_bytes DESC, peak_time) = 1
