-- uses: windowed_chain_records
SELECT hour_end AS hour_window,
       threat_actor,
       count(*) AS attack_count,
       len(list_distinct(list(hostname))) AS unique_targets,
       try_cast(sum(exploit_count) AS BIGINT) AS total_exploits,
       try_cast(sum(webshell_count) AS BIGINT) AS total_webshells,
       max(risk_score) AS max_risk_score,
       list_sort(list_distinct(list(hostname))) AS targeted_hosts
FROM windowed_chain_records
GROUP BY ALL
