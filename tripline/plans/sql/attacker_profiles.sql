-- uses: exploit_hits
WITH agents AS (
    SELECT source_ip, user_agent AS top_user_agent
    FROM exploit_hits
    WHERE user_agent IS NOT NULL
    GROUP BY source_ip, user_agent
    QUALIFY row_number() OVER (PARTITION BY source_ip ORDER BY count(DISTINCT record_id) DESC, user_agent) = 1
), totals AS (
    SELECT source_ip, count(DISTINCT record_id) AS requests FROM web_logs GROUP BY source_ip
)
SELECT source_ip, threat_actor, requests,
       count(DISTINCT record_id) AS exploit_requests,
       count(DISTINCT record_id) FILTER (response_code BETWEEN 200 AND 299) AS answered_exploits,
       count(DISTINCT hostname) AS hosts_attacked,
       count(DISTINCT (timestamp AT TIME ZONE 'UTC')::DATE) AS active_days,
       min(timestamp) AS first_exploit,
       max(timestamp) AS last_exploit,
       top_user_agent
FROM exploit_hits
JOIN totals USING (source_ip)
LEFT JOIN agents USING (source_ip)
GROUP BY ALL
