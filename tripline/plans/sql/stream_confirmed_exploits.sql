-- uses: exploit_hits, webshell_hits
SELECT e.record_id, e.hostname, e.source_ip, e.timestamp AS exploit_time,
       count(DISTINCT d.record_id) AS drops,
       min(d.timestamp) AS first_drop_time
FROM exploit_hits e
JOIN webshell_hits d ON d.hostname = e.hostname AND d.timestamp BETWEEN e.timestamp AND e.timestamp + INTERVAL 5 MINUTE
GROUP BY ALL
