-- uses: infrastructure, infrastructure_links
WITH RECURSIVE labels (node, cluster_id) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM infrastructure
    UNION ALL
    SELECT target, min(l.cluster_id)
    FROM labels l
    JOIN infrastructure_links ON source = l.node
    JOIN recurring.labels known ON known.node = target AND l.cluster_id < known.cluster_id
    GROUP BY target
)
SELECT DISTINCT node, cluster_id,
       count(DISTINCT node) OVER (PARTITION BY cluster_id) AS cluster_size,
       count(DISTINCT hostname) OVER (PARTITION BY cluster_id) AS cluster_hosts
FROM labels
JOIN infrastructure USING (node)
