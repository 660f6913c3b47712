SELECT w.*, w.destination_hostname AS hostname, coalesce(i.label, 'Unknown') AS threat_actor
FROM web_logs w
LEFT JOIN threat_intel i ON i.kind = 'ip' AND i.indicator = w.source_ip
WHERE upper(request_method) = 'POST' AND contains(lower(url_path), 'toolpane.aspx')
