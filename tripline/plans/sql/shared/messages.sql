SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
FROM (
    SELECT * FROM log_messages
    UNION ALL BY NAME
    SELECT *, 'attack-chains' AS topic FROM chain_messages
)
