-- uses: webshell_hits
SELECT *, (epoch_us(removed_at) - epoch_us(dropped_at)) // 1000000 AS dwell_seconds, removed_at IS NULL AS still_present
FROM (
    SELECT d.record_id, d.hostname, d.file_path, d.timestamp AS dropped_at, min(r.timestamp) AS removed_at
    FROM webshell_hits d
    LEFT JOIN file_events r
      ON r.action = 'delete'
     AND r.hostname = d.hostname
     AND lower(r.file_path) = lower(d.file_path)
     AND r.timestamp >= d.timestamp
    WHERE d.hostname IS NOT NULL AND d.file_path IS NOT NULL AND d.timestamp IS NOT NULL
    GROUP BY ALL
)
