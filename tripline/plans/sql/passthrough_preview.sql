-- uses: ingest_web_logs
SELECT * EXCLUDE (message_id, event_date) FROM ingest_web_logs
