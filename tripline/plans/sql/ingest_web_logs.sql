-- uses: good_messages
SELECT message_id,
       try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) AS timestamp,
       body ->> 'source_ip' AS source_ip,
       body ->> 'destination_ip' AS destination_ip,
       body ->> 'destination_hostname' AS destination_hostname,
       body ->> 'url_path' AS url_path,
       body ->> 'query_string' AS query_string,
       body ->> 'request_method' AS request_method,
       body ->> 'referer' AS referer,
       body ->> 'user_agent' AS user_agent,
       try_cast(body ->> 'response_code' AS INT) AS response_code,
       try_cast(body ->> 'response_size' AS BIGINT) AS response_size,
       body ->> 'request_body' AS request_body,
       (timestamp AT TIME ZONE 'UTC')::DATE AS event_date
FROM good_messages
WHERE topic = 'web-logs'
