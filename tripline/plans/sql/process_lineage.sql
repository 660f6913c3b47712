-- uses: processes
WITH RECURSIVE tree AS (
    SELECT record_id, hostname, parent_record_id,
           record_id AS root_record_id, process_name AS root_process_name, 0 AS depth
    FROM processes
    WHERE parent_record_id IS NULL
    UNION ALL
    SELECT p.record_id, p.hostname, p.parent_record_id, root_record_id, root_process_name, depth + 1
    FROM tree t
    JOIN processes p ON p.parent_record_id = t.record_id
)
SELECT * FROM tree
