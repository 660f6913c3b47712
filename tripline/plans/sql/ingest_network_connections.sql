-- uses: good_messages
SELECT message_id,
       try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) AS timestamp,
       body ->> 'hostname' AS hostname,
       body ->> 'process_name' AS process_name,
       try_cast(body ->> 'process_id' AS INT) AS process_id,
       body ->> 'local_address' AS local_address,
       try_cast(body ->> 'local_port' AS INT) AS local_port,
       body ->> 'remote_address' AS remote_address,
       try_cast(body ->> 'remote_port' AS INT) AS remote_port,
       body ->> 'protocol' AS protocol,
       body ->> 'direction' AS direction,
       try_cast(body ->> 'bytes_sent' AS BIGINT) AS bytes_sent,
       try_cast(body ->> 'bytes_received' AS BIGINT) AS bytes_received,
       (timestamp AT TIME ZONE 'UTC')::DATE AS event_date
FROM good_messages
WHERE topic = 'network-connections'
