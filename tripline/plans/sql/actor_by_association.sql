-- uses: infrastructure, infrastructure_links
WITH RECURSIVE nearest (node, hops, candidate_actors) USING KEY (node) AS (
    SELECT DISTINCT node, 0, [label]
    FROM infrastructure
    JOIN threat_intel ON kind = 'ip' AND node = 'ip:' || indicator AND label <> 'Unknown'
    UNION ALL
    SELECT target, min(n.hops) + 1, list_sort(list_distinct(flatten(list(n.candidate_actors))))
    FROM nearest n
    JOIN infrastructure_links ON source = n.node
    ANTI JOIN recurring.nearest seen ON seen.node = target
    GROUP BY target
)
SELECT *, if(len(candidate_actors) = 1, candidate_actors[1], NULL) AS suggested_actor FROM nearest WHERE hops > 0
