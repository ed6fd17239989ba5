SELECT DISTINCT
       h.candidate_joborder_status_history_id AS history_id,
       coalesce(m.old_candidate_id, h.candidate_id) AS candidate_id,
       h.candidate_id AS source_candidate_id,
       h.joborder_id,
       h.event_date::TIMESTAMP AS event_at,
       h.status_from::INTEGER AS status_from,
       h.status_to::INTEGER AS status_to,
       h.date_modified::TIMESTAMP AS modified_at
FROM crm_status_history h
LEFT JOIN clean_merges m ON m.new_candidate_id = h.candidate_id
