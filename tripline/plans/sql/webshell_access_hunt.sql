-- uses: webshell_hits
WITH shells AS (
    SELECT hostname, lower(file_name) AS shell_name, min(timestamp) AS dropped_at
    FROM webshell_hits
    WHERE hostname IS NOT NULL AND file_name IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT shells.*,
       count(DISTINCT record_id) AS uses,
       count(DISTINCT source_ip) AS sources,
       min(timestamp) AS first_use,
       max(timestamp) AS last_use
FROM shells
LEFT JOIN web_logs
  ON destination_hostname = hostname AND lower(string_split(url_path, '/')[-1]) = shell_name AND timestamp >= dropped_at
GROUP BY ALL
