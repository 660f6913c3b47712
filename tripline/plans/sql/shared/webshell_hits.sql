SELECT *
FROM file_events
WHERE action = 'create'
  AND (contains(file_name, 'spinstall') AND ends_with(file_name, '.aspx')
       OR file_name = 'xxx.aspx'
       OR file_hash IN (SELECT indicator FROM threat_intel WHERE kind = 'hash'))
