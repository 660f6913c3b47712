-- uses: c2_hits
SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) + INTERVAL 1 MINUTE AS window_time,
       hostname,
       count(*) AS c2_connections,
       list_sort(list_distinct(list(remote_address))) AS c2_servers,
       try_cast(sum(try_cast(bytes_sent::HUGEINT + bytes_received AS BIGINT)) AS BIGINT) AS total_bytes
FROM c2_hits
WHERE timestamp IS NOT NULL
GROUP BY ALL
