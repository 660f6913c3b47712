-- uses: exploit_hits
WITH conduct AS (
    SELECT source_ip,
           CASE WHEN source_ip IN (SELECT indicator FROM threat_intel WHERE kind = 'ip') THEN 'known_attacker'
                WHEN regexp_full_match(source_ip, '(\d+\.){3}\d+') AND regexp_replace(source_ip, '\d+$', '') IN (
                    SELECT regexp_replace(indicator, '\d+$', '') FROM threat_intel WHERE kind = 'ip'
                ) THEN 'attacker_network'
                WHEN count(*) >= 10 AND count(*) FILTER (response_code >= 400) > count(*) / 2 THEN 'scanner'
                WHEN max((timestamp AT TIME ZONE 'UTC')::DATE) - min((timestamp AT TIME ZONE 'UTC')::DATE) >= 2
                    AND count(*) FILTER (request_method ILIKE 'post' AND url_path ILIKE '%toolpane.aspx%') < count(*) / 2
                    THEN 'regular_client'
           END AS reputation
    FROM web_logs
    WHERE source_ip IS NOT NULL
    GROUP BY source_ip
)
SELECT record_id, hostname, source_ip, threat_actor,
       if(threat_actor = 'Unknown', 25, 55) AS risk_score,
       reputation,
       if(source_ip IS NULL, 'no_address', if(reputation IS NULL, 'unlisted', 'listed')) AS lookup_status
FROM exploit_hits
LEFT JOIN conduct USING (source_ip)
