-- uses: chain_activity_span
SELECT event_date,
       row_number() OVER (
           PARTITION BY event_date ORDER BY max_risk_score DESC, alerts DESC, hits DESC, hostname
       )::INT AS risk_rank,
       * EXCLUDE (event_date)
FROM (
    SELECT (earliest_activity AT TIME ZONE 'UTC')::DATE AS event_date, hostname,
           max(risk_score) AS max_risk_score,
           count(*) FILTER (risk_score >= 50) AS alerts,
           sum(total_events)::BIGINT AS hits
    FROM chain_activity_span
    WHERE hostname IS NOT NULL
    GROUP BY ALL
)
QUALIFY risk_rank <= 20
