-- uses: processes, key_theft_hits, webshell_hits, c2_process_origin
WITH RECURSIVE tree AS (
    SELECT record_id, hostname, timestamp AS started_at, record_id AS member, 0 AS depth
    FROM processes
    WHERE lower(process_name) IN ('cmd.exe', 'powershell.exe') AND lower(parent_process_name) = 'w3wp.exe'
    UNION ALL
    SELECT t.record_id, t.hostname, started_at, p.record_id, depth + 1
    FROM tree t
    JOIN processes p ON p.parent_record_id = t.member
), drop_owners AS (
    SELECT p.record_id AS member
    FROM webshell_hits d
    JOIN processes p ON p.hostname = d.hostname AND p.process_id = d.process_id AND p.timestamp <= d.timestamp
    QUALIFY row_number() OVER (PARTITION BY d.record_id ORDER BY p.timestamp DESC, p.record_id DESC) = 1
)
SELECT record_id, hostname, started_at,
       count(*) AS processes,
       max(depth) AS tree_depth,
       count(*) FILTER (member IN (SELECT record_id FROM key_theft_hits)) AS key_theft_hits,
       coalesce(sum(drops), 0)::BIGINT AS webshell_hits,
       coalesce(sum(calls), 0)::BIGINT AS c2_hits
FROM tree
LEFT JOIN (SELECT member, count(*) AS drops FROM drop_owners GROUP BY ALL) USING (member)
LEFT JOIN (SELECT process_record_id AS member, count(*) AS calls FROM c2_process_origin GROUP BY ALL) USING (member)
GROUP BY record_id, hostname, started_at
