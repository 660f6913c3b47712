-- uses: timed_hits
WITH settings AS (
    SELECT width_minutes, unnest([25, 50, 75, 90]) AS threshold FROM unnest([1, 5, 15, 60]) widths (width_minutes)
), alerts AS (
    SELECT width_minutes, threshold, hostname, time_bucket(INTERVAL 1 HOUR, min(timestamp)) AS hour
    FROM timed_hits, settings
    WHERE hostname IS NOT NULL
    GROUP BY width_minutes, threshold, hostname, time_bucket(to_minutes(width_minutes), timestamp)
    HAVING sum(DISTINCT signal_points) + max(actor_points) >= threshold
), cases AS (
    SELECT width_minutes, threshold, hostname, time_bucket(INTERVAL 1 HOUR, hour_start) AS hour,
           max(compromised) = 1 AS positive
    FROM host_verdicts, settings
    WHERE compromised IN (0, 1)
    GROUP BY ALL
), outcomes AS (
    SELECT width_minutes, threshold, hostname FROM alerts
    UNION ALL BY NAME
    SELECT width_minutes, threshold, positive, true AS flagged
    FROM cases SEMI JOIN alerts USING (width_minutes, threshold, hostname, hour)
    UNION ALL BY NAME
    SELECT width_minutes, threshold, positive, false AS flagged
    FROM cases ANTI JOIN alerts USING (width_minutes, threshold, hostname, hour)
)
SELECT width_minutes, threshold,
       count(hostname) AS alerts,
       count(DISTINCT hostname) AS hosts,
       count(*) FILTER (flagged AND positive) AS true_positives,
       count(*) FILTER (flagged AND NOT positive) AS false_positives,
       count(*) FILTER (NOT flagged AND positive) AS false_negatives
FROM settings
LEFT JOIN outcomes USING (width_minutes, threshold)
GROUP BY ALL
