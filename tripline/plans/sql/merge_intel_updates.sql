-- uses: intel_history
SELECT indicator, kind, label, update_id, effective_at
FROM intel_history
QUALIFY row_number() OVER (PARTITION BY indicator ORDER BY effective_at DESC NULLS LAST, update_id DESC) = 1 AND listed
