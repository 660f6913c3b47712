-- uses: messages, good_messages
SELECT message_id, topic, payload,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN body IS NULL THEN 'not_object'
            ELSE 'bad_field' END AS reason
FROM messages ANTI JOIN good_messages USING (topic, message_id)
WHERE topic IN ('web-logs', 'process-events', 'file-events', 'network-connections')
