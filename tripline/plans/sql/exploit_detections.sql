-- uses: timed_hits
SELECT window_time, hostname,
       count(*) AS exploit_attempts,
       count(DISTINCT source_ip) AS unique_exploit_ips,
       list_sort(list_distinct(list(source_ip))) AS exploit_source_ips,
       list_sort(list_distinct(list(nullif(threat_actor, 'Unknown'))))
           || if(bool_or(threat_actor = 'Unknown'), ['Unknown'], []) AS threat_actors
FROM timed_hits
WHERE signal = 'exploit'
GROUP BY window_time, hostname
