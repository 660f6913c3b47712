-- uses: timed_hits
SELECT window_time, hostname,
       count(*) AS webshell_file_count,
       list_sort(list_distinct(list(file_name))) AS webshell_files,
       list_sort(list_distinct(list(file_hash))) AS file_hashes
FROM timed_hits
WHERE signal = 'webshell'
GROUP BY ALL
