-- uses: exploit_hits
SELECT *
FROM (
    SELECT source_ip, threat_actor,
           count(DISTINCT hostname) OVER (
               PARTITION BY source_ip ORDER BY epoch_us(timestamp) RANGE 599999999 PRECEDING
           ) AS peak_hosts,
           timestamp AS peak_time,
           count(DISTINCT hostname) OVER (PARTITION BY source_ip) AS total_hosts
    FROM exploit_hits
    WHERE timestamp IS NOT NULL AND source_ip IS NOT NULL AND hostname IS NOT NULL
)
WHERE peak_hosts >= 5
QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY peak_hosts DESC, peak_time) = 1
