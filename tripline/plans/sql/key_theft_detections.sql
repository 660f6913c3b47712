-- uses: timed_hits
SELECT window_time, hostname,
       count(*) AS key_theft_attempts,
       list_sort(list_distinct(list(process_name))) AS suspicious_processes,
       list_sort(list_distinct(list(command_line))) AS suspicious_commands
FROM timed_hits
WHERE signal = 'key_theft'
GROUP BY ALL
