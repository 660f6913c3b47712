-- uses: timed_hits
WITH spaced AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY hostname ORDER BY timestamp) + INTERVAL 30 MINUTE AS opens
    FROM timed_hits
    WHERE hostname IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hostname ORDER BY timestamp) AS incident FROM spaced
)
SELECT hostname, min(timestamp) AS started_at, max(timestamp) AS ended_at,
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
FROM numbered
GROUP BY hostname, incident
