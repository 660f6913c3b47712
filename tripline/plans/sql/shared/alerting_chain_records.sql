-- uses: triaged_chain_records
SELECT * FROM triaged_chain_records WHERE list_has_all(['detection_time'], mistyped) AND risk_score >= 50
