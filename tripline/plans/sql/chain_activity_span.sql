-- uses: timed_hits
SELECT window_time, hostname,
       coalesce(min(nullif(threat_actor, 'Unknown')), 'Unknown') AS threat_actor,
       (sum(DISTINCT signal_points) + max(actor_points))::INT AS risk_score,
       count(*) FILTER (signal = 'exploit') AS exploit_count,
       count(*) FILTER (signal = 'webshell') AS webshell_count,
       count(*) FILTER (signal = 'key_theft') AS key_theft_count,
       count(*) FILTER (signal = 'c2') AS c2_count,
       min(timestamp) AS earliest_activity,
       max(timestamp) AS latest_activity,
       count(*) AS total_events,
       array_to_string(list_sort(list_distinct(list(process_name))), ',') AS affected_processes
FROM timed_hits
GROUP BY window_time, hostname
