-- uses: infrastructure
SELECT DISTINCT a.node AS source, b.node AS target
FROM infrastructure a
JOIN infrastructure b USING (hostname, minute)
