-- uses: exploit_detections
SELECT window_time, hostname, exploit_attempts, unique_exploit_ips,
       if(window_time + INTERVAL 10 SECOND
              <= (SELECT max(timestamp) FROM web_logs WHERE timestamp < TIMESTAMPTZ '2025-01-28 00:00:30+00'),
          1, 2) AS emitted_in_run
FROM exploit_detections
