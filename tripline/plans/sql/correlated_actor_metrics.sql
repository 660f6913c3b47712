-- uses: chain_activity_span
SELECT time_bucket(INTERVAL 1 HOUR, earliest_activity) + INTERVAL 1 HOUR AS window_time,
       'threat_actor_activity' AS analysis_type,
       threat_actor,
       min(hostname) AS hostname,
       'attack_count' AS metric_name,
       count(*)::DOUBLE AS metric_value,
       concat('Targets: ', count(DISTINCT hostname), ', Max Risk: ', max(risk_score)) AS details
FROM chain_activity_span
WHERE threat_actor <> 'Unknown'
GROUP BY 1, threat_actor
