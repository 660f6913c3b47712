-- uses: chain_records
SELECT message_id,
       CASE WHEN concat(earliest_activity, latest_activity, total_events, affected_processes || '.') <> ''
            THEN 'extended'
            WHEN concat(window_time, exploit_count, webshell_count, key_theft_count, c2_count) <> '' THEN 'windowed'
            WHEN concat(detection_time, source_ip || '.', url_path || '.') <> '' THEN 'instant'
            ELSE 'other' END AS shape,
       * EXCLUDE (message_id, arrived_at, chain_time, mistyped)
FROM chain_records
WHERE len(mistyped) = 0
