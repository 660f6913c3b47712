-- uses: exploit_hits, webshell_hits, key_theft_hits, c2_hits
WITH dropped AS (
    SELECT e.record_id, e.hostname, e.source_ip, e.timestamp AS exploit_time, min(h.timestamp) AS webshell_time
    FROM exploit_hits e
    JOIN webshell_hits h
      ON h.hostname = e.hostname AND h.timestamp BETWEEN e.timestamp AND e.timestamp + INTERVAL 1 HOUR
    GROUP BY ALL
), robbed AS (
    SELECT e.*, min(h.timestamp) AS key_theft_time
    FROM dropped e
    LEFT JOIN key_theft_hits h
      ON h.hostname = e.hostname AND h.timestamp BETWEEN webshell_time AND exploit_time + INTERVAL 1 HOUR
    GROUP BY ALL
), called AS (
    SELECT e.*, min(h.timestamp) AS c2_time
    FROM robbed e
    LEFT JOIN c2_hits h
      ON h.hostname = e.hostname AND h.timestamp BETWEEN key_theft_time AND exploit_time + INTERVAL 1 HOUR
    GROUP BY ALL
)
SELECT *, 2 + (key_theft_time IS NOT NULL)::INT + (c2_time IS NOT NULL)::INT AS stages FROM called
