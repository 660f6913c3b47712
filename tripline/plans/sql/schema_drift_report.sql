-- uses: message_fields, declared_fields
SELECT topic,
       name AS field_name,
       CASE json_type WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BIGINT' THEN 'number'
                      WHEN 'UBIGINT' THEN 'number'
                      WHEN 'DOUBLE' THEN 'number'
                      ELSE lower(json_type) END AS json_type,
       count(*) AS messages,
       min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival,
       coalesce(bool_or(list_contains(names, name)), false) AS declared
FROM message_fields
LEFT JOIN declared_fields USING (topic)
GROUP BY 1, 2, 3
