-- uses: alerting_chain_records
SELECT *
FROM (
    SELECT window_time, hostname, threat_actor, risk_score, priority, chain_status, alert_title,
           exploit_count, webshell_count, key_theft_count, c2_count, ioc_context, TIMESTAMPTZ '2025-02-01 00:00:00+00'
    FROM alerting_chain_records
) alerts (
    detection_window, hostname, threat_actor, risk_score, priority, chain_status, alert_title,
    exploit_attempts, webshells_deployed, key_theft_attempts, c2_connections, ioc_details, alert_generated_at
)
