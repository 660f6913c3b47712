-- uses: messages, mistyped_fields
SELECT * FROM messages ANTI JOIN mistyped_fields USING (topic, message_id) WHERE body IS NOT NULL
