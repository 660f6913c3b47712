SELECT parent_name, child_name,
       list_sort(list_distinct(list(hostname))) AS hostnames,
       count(DISTINCT record_id) AS launches,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       child_hosts
FROM (
    SELECT *,
           lower(trim(parent_process_name, ' ')) AS parent_name,
           lower(trim(process_name, ' ')) AS child_name,
           count(DISTINCT hostname) OVER (PARTITION BY child_name) AS child_hosts
    FROM process_events
    WHERE hostname IS NOT NULL AND parent_process_name IS NOT NULL AND process_name IS NOT NULL
)
GROUP BY parent_name, child_name, child_hosts
HAVING count(DISTINCT hostname) <= 3
