SELECT *
FROM (
    SELECT *,
           EXISTS (FROM threat_intel WHERE kind = 'domain' AND ends_with(remote_address, '.' || indicator)) AS is_tunnel
    FROM network_connections
)
WHERE is_tunnel
   OR remote_port IN (4444, 8080, 8443, 9001)
   OR protocol = 'tcp' AND direction = 'outbound' AND bytes_sent > 1000000
