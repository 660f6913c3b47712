-- uses: messages
SELECT topic, message_id, arrived_at, field.key AS name, field.type AS json_type, field.value ->> '$' AS text
FROM messages, json_each(body) field
