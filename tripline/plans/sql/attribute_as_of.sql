-- uses: exploit_hits, intel_history, merge_intel_updates
SELECT record_id, timestamp, source_ip,
       CASE WHEN timestamp IS NOT NULL THEN if(h.listed AND h.kind = 'ip', h.label, 'Unknown') END AS actor_then,
       coalesce(n.label, 'Unknown') AS actor_now,
       coalesce(actor_then <> actor_now, false) AS reattributed
FROM exploit_hits
LEFT JOIN intel_history h ON h.indicator = source_ip AND coalesce(h.effective_at, timestamp) <= timestamp
LEFT JOIN merge_intel_updates n ON n.indicator = source_ip AND n.kind = 'ip'
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY h.effective_at DESC NULLS LAST, h.update_id DESC) = 1
