SELECT indicator, kind, label, update_id, effective_at, arrived_at, change_type = 'upsert' AS listed
FROM intel_updates
WHERE indicator <> ''
  AND effective_at IS NOT NULL
  AND (change_type = 'remove' OR change_type = 'upsert' AND kind IN ('ip', 'hash', 'domain') AND label IS NOT NULL)
UNION ALL BY NAME
SELECT *, true AS listed FROM threat_intel
