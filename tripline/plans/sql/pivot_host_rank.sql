-- uses: moves
WITH RECURSIVE links AS (
    SELECT DISTINCT source, target FROM moves
), hosts AS MATERIALIZED (
    SELECT hostname,
           (SELECT count(*) FROM links WHERE target = hostname) AS in_links,
           (SELECT count(*) FROM links WHERE source = hostname) AS out_links,
           count(*) OVER () AS n
    FROM (SELECT source AS hostname FROM links UNION SELECT target FROM links)
), ranks AS (
    SELECT *, 1 / n AS pivot_score, 0 AS step FROM hosts
    UNION ALL
    SELECT r.hostname, r.in_links, r.out_links, r.n,
           0.15 / r.n + 0.85 * (coalesce(received, 0) + sum(if(r.out_links = 0, r.pivot_score, 0)) OVER () / r.n),
           r.step + 1
    FROM ranks r
    LEFT JOIN (
        SELECT target, sum(pivot_score / out_links) AS received FROM ranks JOIN links ON source = hostname GROUP BY ALL
    ) ON target = r.hostname
    WHERE r.step < 20
)
SELECT hostname, in_links, out_links, pivot_score FROM ranks WHERE step = 20
