-- uses: timed_hits
SELECT signal, window_time, hostname,
       count(*) AS hits,
       count(DISTINCT indicator) AS distinct_indicators,
       list_sort(list_distinct(list(indicator))) AS indicators
FROM timed_hits
GROUP BY ALL
