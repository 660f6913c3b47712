-- uses: windowed_chain_records
SELECT hour_end AS window_time,
       threat_actor,
       count(*) AS attack_count,
       len(list_distinct(list(hostname))) AS unique_targets,
       max(risk_score) AS max_risk_score,
       count(*) FILTER (arrived_at < TIMESTAMPTZ '2025-01-28 00:00:30+00') AS count_at_stop
FROM windowed_chain_records
GROUP BY ALL
