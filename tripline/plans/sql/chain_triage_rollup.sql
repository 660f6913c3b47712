-- uses: triaged_chain_records
SELECT bit_count(grouping(event_date, priority, chain_status))::INT AS rollup_level,
       event_date, priority, chain_status,
       count(*) AS chains,
       count(*) FILTER (risk_score >= 50) AS alerts,
       count(DISTINCT hostname) AS hosts,
       max(risk_score) AS max_risk_score
FROM (SELECT *, (chain_time AT TIME ZONE 'UTC')::DATE AS event_date FROM triaged_chain_records)
WHERE len(mistyped) = 0 AND chain_time IS NOT NULL
GROUP BY ROLLUP (event_date, priority, chain_status)
HAVING count(*) > 0
