WITH keys(kind, parts) AS (
    SELECT 'history_id', [candidate_joborder_status_history_id::VARCHAR] FROM crm_status_history
    UNION ALL SELECT 'doc_no', [doc_no] FROM fin_transactions
    UNION ALL SELECT 'target_month', [user_id::VARCHAR, target_month] FROM fin_targets
    UNION ALL SELECT 'grant', [email, team] FROM access_list
    UNION ALL SELECT 'placement', [candidate_id::VARCHAR, joborder_id::VARCHAR] FROM clean_placements
    UNION ALL SELECT 'invoice', [placement_ref] FROM clean_transactions WHERE doc_type = 'INV'
)
SELECT kind, parts[1] AS key_1, parts[2] AS key_2, count(*) AS occurrences
FROM keys
WHERE list_count(parts) = len(parts)
GROUP BY kind, parts
HAVING occurrences > 1
