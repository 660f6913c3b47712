-- uses: chain_records
SELECT *, time_bucket(INTERVAL 1 HOUR, chain_time) + INTERVAL 1 HOUR AS hour_end
FROM chain_records
WHERE list_has_all(['earliest_activity', 'latest_activity', 'total_events'], mistyped)
  AND threat_actor <> 'Unknown'
  AND chain_time IS NOT NULL
