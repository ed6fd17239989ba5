SELECT old_candidate_id, new_candidate_id, date_modified::TIMESTAMP AS modified_at
FROM crm_candidate_duplicates
