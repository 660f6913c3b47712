-- uses: c2_hits
SELECT c.record_id, c.timestamp, c.hostname, c.process_id, c.remote_address,
       p.record_id AS process_record_id, p.timestamp AS started_at, p.command_line, p.user_name, p.parent_process_name
FROM c2_hits c
LEFT JOIN process_events p ON p.hostname = c.hostname AND p.process_id = c.process_id AND p.timestamp <= c.timestamp
QUALIFY row_number() OVER (PARTITION BY c.record_id ORDER BY p.timestamp DESC, p.record_id DESC) = 1
