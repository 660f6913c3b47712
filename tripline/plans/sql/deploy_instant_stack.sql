-- uses: streamed_exploits
SELECT 'alerts' AS sink, NULL::TIMESTAMPTZ AS window_time, hostname, threat_actor,
       'P3' AS priority, 'SUSPICIOUS_ACTIVITY' AS chain_status, NULL::DOUBLE AS metric_value,
       concat('Attack Detected on ', hostname, ' by ', threat_actor) AS summary
FROM streamed_exploits
WHERE threat_actor <> 'Unknown'
UNION ALL
SELECT 'metrics', TIMESTAMPTZ '2025-02-01 01:00:00+00', min(hostname), threat_actor, NULL, NULL, count(*),
       concat('Targets: ', count(DISTINCT hostname), ', Max Risk: 55')
FROM streamed_exploits
WHERE threat_actor <> 'Unknown'
GROUP BY threat_actor
