-- uses: webshell_hits, moves
WITH RECURSIVE origins AS (
    SELECT hostname, min(timestamp) AS arrival
    FROM webshell_hits
    WHERE hostname IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY hostname
), visits (hostname, arrival, hops) USING KEY (hostname, arrival) AS (
    SELECT *, 0 FROM origins
    UNION ALL
    SELECT DISTINCT m.target, m.timestamp, v.hops + 1
    FROM visits v
    JOIN moves m ON m.source = v.hostname AND m.timestamp >= v.arrival
    ANTI JOIN recurring.visits seen ON seen.hostname = m.target AND seen.arrival = m.timestamp
)
SELECT hostname, min(arrival) AS reached_at, min(hops) AS min_hops FROM visits GROUP BY hostname
