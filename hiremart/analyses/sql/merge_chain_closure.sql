WITH RECURSIVE walks(origin, reached, path) AS (
    SELECT new_candidate_id, old_candidate_id, [new_candidate_id] FROM clean_merges
    UNION ALL
    SELECT origin, old_candidate_id, list_append(path, reached)
    FROM walks JOIN clean_merges ON new_candidate_id = reached
    WHERE NOT list_contains(path, reached)
)
SELECT new_candidate_id, old_candidate_id, reached AS final_candidate_id, len(path)::INTEGER AS hops,
       reached IS NULL AS in_loop, ifnull(hops = 1, false) AS one_hop_is_enough
FROM clean_merges
LEFT JOIN (SELECT * FROM walks ANTI JOIN clean_merges ON new_candidate_id = reached) ON origin = new_candidate_id
