-- uses: alerting_chain_records
WITH RECURSIVE queued AS MATERIALIZED (
    SELECT message_id, arrived_at, hostname, priority,
           dense_rank() OVER (ORDER BY hostname, priority) AS subject,
           row_number() OVER (PARTITION BY hostname, priority ORDER BY arrived_at, message_id) AS turn
    FROM alerting_chain_records
), decided AS (
    SELECT *, arrived_at AS paged_at, message_id AS page_message_id FROM queued WHERE turn = 1
    UNION ALL
    SELECT q.*,
           if(q.arrived_at >= paged_at + INTERVAL 30 MINUTE, q.arrived_at, paged_at),
           if(q.arrived_at >= paged_at + INTERVAL 30 MINUTE, q.message_id, page_message_id)
    FROM decided d
    JOIN queued q ON q.subject = d.subject AND q.turn = d.turn + 1
)
SELECT message_id, arrived_at, hostname, priority, message_id = page_message_id AS paged, page_message_id FROM decided
