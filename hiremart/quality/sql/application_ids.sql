SELECT candidate_id, joborder_id, (candidate_id::HUGEINT * 100000 + joborder_id)::DECIMAL(38, 0) AS application_id,
       joborder_id BETWEEN 0 AND 99999 AS in_range, count(*) OVER (PARTITION BY application_id) AS shared_by
FROM (SELECT DISTINCT candidate_id, joborder_id FROM clean_status_history)
