-- uses: backfill_instant_detections
SELECT * EXCLUDE (record_id, event_time, event_date) FROM backfill_instant_detections
