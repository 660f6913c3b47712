-- uses: triaged_chain_records
SELECT message_id, hostname, risk_score, priority, chain_status, alert_title
FROM triaged_chain_records
WHERE len(mistyped) = 0
