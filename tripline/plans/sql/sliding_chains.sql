-- uses: timed_hits
SELECT window_time + to_minutes(shift) AS window_time, hostname,
       coalesce(min(nullif(threat_actor, 'Unknown')), 'Unknown') AS threat_actor,
       (sum(DISTINCT signal_points) + max(actor_points))::INT AS risk_score,
       CASE WHEN NOT bool_or(signal = 'exploit') THEN 'SUSPICIOUS_ACTIVITY'
            WHEN NOT bool_or(signal = 'webshell') THEN 'INITIAL_EXPLOITATION'
            WHEN NOT bool_or(signal = 'key_theft') THEN 'PARTIAL_CHAIN'
            ELSE 'COMPLETE_CHAIN' END AS chain_status,
       count(*) FILTER (signal = 'exploit') AS exploit_count,
       count(*) FILTER (signal = 'webshell') AS webshell_count,
       count(*) FILTER (signal = 'key_theft') AS key_theft_count,
       count(*) FILTER (signal = 'c2') AS c2_count
FROM timed_hits, unnest([0, 1, 2, 3, 4]) shifts (shift)
WHERE hostname IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT signal) > 1
