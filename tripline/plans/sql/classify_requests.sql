SELECT record_id, source_ip,
       coalesce(upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx'), false) AS is_exploit,
       coalesce(label, 'Unknown') AS threat_actor,
       if(threat_actor = 'Unknown', 0, 30) + if(is_exploit, 25, 0) AS risk_score
FROM web_logs
LEFT JOIN threat_intel ON kind = 'ip' AND indicator = source_ip
