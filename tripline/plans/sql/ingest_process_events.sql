-- uses: good_messages
SELECT message_id,
       try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) AS timestamp,
       body ->> 'hostname' AS hostname,
       try_cast(body ->> 'process_id' AS INT) AS process_id,
       body ->> 'process_name' AS process_name,
       body ->> 'process_path' AS process_path,
       body ->> 'command_line' AS command_line,
       try_cast(body ->> 'parent_process_id' AS INT) AS parent_process_id,
       body ->> 'parent_process_name' AS parent_process_name,
       body ->> 'user_name' AS user_name,
       body ->> 'process_hash' AS process_hash,
       (timestamp AT TIME ZONE 'UTC')::DATE AS event_date
FROM good_messages
WHERE topic = 'process-events'
