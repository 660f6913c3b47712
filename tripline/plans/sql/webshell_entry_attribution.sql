-- uses: exploit_hits, webshell_hits
SELECT d.record_id, d.hostname, d.file_name, d.timestamp AS dropped_at,
       e.record_id AS exploit_record_id, e.timestamp AS exploit_time, e.source_ip, e.threat_actor
FROM webshell_hits d
LEFT JOIN exploit_hits e
  ON e.hostname = d.hostname AND e.timestamp BETWEEN d.timestamp - INTERVAL 1 HOUR AND d.timestamp
QUALIFY row_number() OVER (PARTITION BY d.record_id ORDER BY e.timestamp DESC, e.record_id DESC) = 1
