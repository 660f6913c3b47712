-- uses: good_messages
SELECT message_id,
       try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) AS timestamp,
       body ->> 'hostname' AS hostname,
       body ->> 'file_path' AS file_path,
       body ->> 'file_name' AS file_name,
       body ->> 'file_hash' AS file_hash,
       try_cast(body ->> 'file_size' AS BIGINT) AS file_size,
       body ->> 'action' AS action,
       body ->> 'process_name' AS process_name,
       try_cast(body ->> 'process_id' AS INT) AS process_id,
       (timestamp AT TIME ZONE 'UTC')::DATE AS event_date
FROM good_messages
WHERE topic = 'file-events'
