WITH started AS (SELECT DISTINCT * FROM process_events WHERE hostname IS NOT NULL AND timestamp IS NOT NULL)
SELECT child.*, parent.record_id AS parent_record_id
FROM started child
LEFT JOIN started parent
  ON parent.hostname = child.hostname
 AND parent.process_id = child.parent_process_id
 AND parent.timestamp < child.timestamp
QUALIFY row_number() OVER (PARTITION BY child.record_id ORDER BY parent.timestamp DESC, parent.record_id DESC) = 1
