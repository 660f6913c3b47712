WITH letters AS (
    SELECT command_line, unnest(regexp_extract_all(command_line, '(?s).')) AS letter
    FROM (SELECT DISTINCT command_line FROM process_events)
), entropies AS (
    SELECT command_line, entropy(letter) AS entropy FROM letters GROUP BY command_line
)
SELECT record_id, timestamp, hostname, process_name, length(command_line)::INT AS command_length, entropy
FROM process_events
JOIN entropies USING (command_line)
WHERE entropy > 5.1
