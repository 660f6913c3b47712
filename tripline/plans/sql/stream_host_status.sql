-- uses: chain_records
SELECT hostname,
       chain_time AS last_time,
       message_id AS last_message_id,
       threat_actor AS last_actor,
       risk_score AS last_risk_score,
       count(*) OVER host AS chains,
       count(*) FILTER (risk_score >= 50) OVER host AS alerts,
       max(risk_score) OVER host AS max_risk_score
FROM chain_records
WHERE len(mistyped) = 0 AND hostname IS NOT NULL AND chain_time IS NOT NULL
WINDOW host AS (PARTITION BY hostname)
QUALIFY row_number() OVER (host ORDER BY chain_time DESC, message_id DESC) = 1
