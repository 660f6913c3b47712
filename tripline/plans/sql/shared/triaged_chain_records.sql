-- uses: chain_records
SELECT *,
       'P' || least(if(risk_score >= 90 AND attributed, 1, 4),
                    if(risk_score >= 75, 2, 4),
                    if(key_theft_count > 0, 2, 4),
                    if(risk_score >= 50, 3, 4)) AS priority,
       ['SUSPICIOUS_ACTIVITY', 'INITIAL_EXPLOITATION', 'PARTIAL_CHAIN', 'COMPLETE_CHAIN'][stage] AS chain_status,
       concat('Attack Detected on ', hostname, if(attributed, ' by ' || threat_actor, '')) AS alert_title
FROM (
    SELECT *,
           threat_actor <> 'Unknown' AS attributed,
           if(exploit_count > 0, if(webshell_count > 0, if(key_theft_count > 0, 4, 3), 2), 1) AS stage
    FROM chain_records
)
