-- uses: classify_requests
SELECT count(*) AS total_events,
       count(*) FILTER (is_exploit) AS exploit_events,
       count(*) FILTER (NOT is_exploit) AS normal_events
FROM classify_requests
