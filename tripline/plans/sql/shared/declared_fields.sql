SELECT *
FROM (VALUES
    ('web-logs', ['timestamp', 'source_ip', 'destination_ip', 'destination_hostname', 'url_path', 'query_string',
        'request_method', 'referer', 'user_agent', 'response_code', 'response_size', 'request_body']),
    ('process-events', ['timestamp', 'hostname', 'process_id', 'process_name', 'process_path', 'command_line',
        'parent_process_id', 'parent_process_name', 'user_name', 'process_hash']),
    ('file-events', ['timestamp', 'hostname', 'file_path', 'file_name', 'file_hash', 'file_size', 'action',
        'process_name', 'process_id']),
    ('network-connections', ['timestamp', 'hostname', 'process_name', 'process_id', 'local_address', 'local_port',
        'remote_address', 'remote_port', 'protocol', 'direction', 'bytes_sent', 'bytes_received']),
    ('attack-chains', ['window_time', 'hostname', 'threat_actor', 'risk_score', 'exploit_count', 'webshell_count',
        'key_theft_count', 'c2_count', 'detection_time', 'source_ips', 'ioc_context', 'source_ip', 'url_path',
        'query_string', 'referer', 'earliest_activity', 'latest_activity', 'total_events', 'affected_processes'])
) declared (topic, names)
