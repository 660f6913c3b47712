-- uses: ingest_mixed_chains
SELECT *, published_score IS DISTINCT FROM risk_score AS changed
FROM (
    SELECT message_id, hostname, risk_score AS published_score,
           if(threat_actor <> 'Unknown', 30, 0) + if(exploit_count > 0 OR shape = 'instant', 25, 0)
               + if(webshell_count > 0, 20, 0) + if(key_theft_count > 0, 15, 0) + if(c2_count > 0, 10, 0) AS risk_score
    FROM ingest_mixed_chains
)
