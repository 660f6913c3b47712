WITH owners AS (
    SELECT local_address, hostname
    FROM network_connections
    WHERE hostname IS NOT NULL
    GROUP BY local_address, hostname
    QUALIFY row_number() OVER (PARTITION BY local_address ORDER BY count(DISTINCT record_id) DESC, hostname) = 1
)
SELECT c.hostname AS source, o.hostname AS target, c.timestamp
FROM network_connections c
JOIN owners o ON o.local_address = c.remote_address AND o.hostname <> c.hostname
WHERE direction = 'outbound' AND remote_port IN (445, 3389, 5985) AND timestamp IS NOT NULL
