SELECT *
FROM process_events
WHERE regexp_matches(command_line, 'MachineKey|ValidationKey|DecryptionKey')
   OR process_name = 'powershell.exe' AND regexp_matches(command_line, '(?s)aspnet.regiis')
