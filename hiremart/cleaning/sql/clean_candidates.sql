SELECT candidate_id, can_relocate = '1' AS can_relocate,
       date_created::TIMESTAMP AS created_at, date_modified::TIMESTAMP AS modified_at
FROM crm_candidate
ANTI JOIN clean_merges ON new_candidate_id = candidate_id
