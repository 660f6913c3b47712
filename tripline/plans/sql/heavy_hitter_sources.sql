SELECT source_ip, coalesce(label, 'Unknown') AS threat_actor,
       count(*) AS estimated_requests,
       (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM web_logs
LEFT JOIN threat_intel ON kind = 'ip' AND indicator = source_ip
WHERE source_ip IS NOT NULL
GROUP BY source_ip, label
QUALIFY estimated_requests * 500 > total_requests
