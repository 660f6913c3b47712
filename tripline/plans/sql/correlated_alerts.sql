-- uses: correlated_chains
SELECT *
FROM (
    SELECT window_time, hostname, threat_actor, risk_score,
           if(risk_score >= 90, 'P1', if(risk_score < 75 AND key_theft_count = 0, 'P3', 'P2')),
           if(webshell_count = 0, 'INITIAL_EXPLOITATION', if(key_theft_count = 0, 'PARTIAL_CHAIN', 'COMPLETE_CHAIN')),
           concat('Attack Detected on ', hostname, ' by ' || nullif(threat_actor, 'Unknown')),
           exploit_count, webshell_count, key_theft_count, c2_count, ioc_context, detection_time
    FROM correlated_chains
    WHERE risk_score >= 50
) alerts (
    detection_window, hostname, threat_actor, risk_score, priority, chain_status, alert_title,
    exploit_attempts, webshells_deployed, key_theft_attempts, c2_connections, ioc_details, alert_generated_at
)
