-- uses: c2_hits
WITH contacts AS (
    SELECT hostname, remote_address, remote_port, timestamp,
           bool_or(record_id IN (SELECT record_id FROM c2_hits)) AS known
    FROM network_connections
    WHERE direction = 'outbound' AND hostname || remote_address || remote_port || timestamp IS NOT NULL
    GROUP BY hostname, remote_address, remote_port, timestamp
), gaps AS (
    SELECT *, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (channel ORDER BY timestamp) AS gap
    FROM contacts
    WINDOW channel AS (PARTITION BY hostname, remote_address, remote_port)
), periods AS (
    SELECT *, quantile_disc(gap, 0.5) OVER (PARTITION BY hostname, remote_address, remote_port) AS period FROM gaps
)
SELECT hostname, remote_address, remote_port,
       count(*) AS contacts,
       period / 1e6 AS period_seconds,
       count(*) FILTER (abs(gap - period) * 10 <= period) AS regular_gaps,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       bool_or(known) AS known_c2
FROM periods
GROUP BY hostname, remote_address, remote_port, period
HAVING count(*) >= 10 AND regular_gaps * 5 >= count(gap) * 4
