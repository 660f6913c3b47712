-- uses: attack_chain_job
SELECT 'alerts' AS sink, window_time, hostname, threat_actor,
       'P3' AS priority, 'INITIAL_EXPLOITATION' AS chain_status, NULL::DOUBLE AS metric_value,
       concat('Attack Detected on ', hostname, ' by ', threat_actor) AS summary
FROM attack_chain_job
WHERE threat_actor <> 'Unknown'
UNION ALL
SELECT 'metrics', time_bucket(INTERVAL 1 HOUR, window_time + INTERVAL 59 MINUTE) AS hour_end, min(hostname),
       threat_actor, NULL, NULL, count(*), concat('Targets: ', count(DISTINCT hostname), ', Max Risk: 55')
FROM attack_chain_job
WHERE threat_actor <> 'Unknown'
GROUP BY hour_end, threat_actor
