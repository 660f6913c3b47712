-- uses: exploit_hits, intel_history
WITH refreshed AS (
    SELECT indicator, label
    FROM intel_history
    WHERE coalesce(arrived_at < TIMESTAMPTZ '2025-01-28 00:00:30+00', true)
    QUALIFY row_number() OVER (PARTITION BY indicator ORDER BY effective_at DESC NULLS LAST, update_id DESC) = 1
        AND listed AND kind = 'ip'
), attributed AS (
    SELECT record_id, hostname, source_ip,
           if(arrived_at < TIMESTAMPTZ '2025-01-28 00:00:30+00', 1, 2) AS intel_version,
           if(intel_version = 1, threat_actor, coalesce(label, 'Unknown')) AS threat_actor
    FROM exploit_hits
    LEFT JOIN refreshed ON indicator = source_ip
)
SELECT *, if(threat_actor = 'Unknown', 25, 55) AS risk_score FROM attributed
