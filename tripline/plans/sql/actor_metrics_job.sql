-- uses: windowed_chain_records
SELECT hour_end AS window_time,
       'threat_actor_activity' AS analysis_type,
       threat_actor,
       min(hostname) AS hostname,
       'attack_count' AS metric_name,
       count(*)::DOUBLE AS metric_value,
       concat('Targets: ', count(DISTINCT hostname), ', Max Risk: ', max(risk_score)) AS details
FROM windowed_chain_records
GROUP BY hour_end, threat_actor
