-- uses: chain_records
WITH alerting AS (
    SELECT *, if(json_valid(ioc_context), ioc_context, 'null') AS summary
    FROM chain_records
    WHERE len(mistyped) = 0 AND risk_score >= 50 AND chain_time IS NOT NULL
)
SELECT date_trunc('hour', chain_time) + INTERVAL 1 HOUR AS window_time,
       if(contains(hostname, '.'), lower(hostname[strpos(hostname, '.') + 1:]), NULL) AS site,
       count(*) AS alerts,
       count(DISTINCT hostname) AS hosts,
       coalesce(sum(if(json_type(summary) = 'OBJECT', list_sum(json_array_length(summary, '$.*')), 0)), 0)::BIGINT AS iocs,
       max(risk_score) AS max_risk_score
FROM alerting
GROUP BY 1, 2
