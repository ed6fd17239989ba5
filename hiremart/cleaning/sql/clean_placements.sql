SELECT placement_ref, joborder_id,
       coalesce(m.old_candidate_id, p.candidate_id) AS candidate_id, p.candidate_id AS source_candidate_id,
       consultant_user_id, booking_office,
       strptime(date_placed, '%d/%m/%Y')::DATE AS placed_date,
       strptime(start_date, '%d/%m/%Y')::DATE AS start_date,
       strptime(leave_date, '%d/%m/%Y')::DATE AS leave_date,
       salary::DECIMAL(18, 2) AS salary, fee_pct::DECIMAL(5, 2) AS fee_pct, currency,
       strptime(p.modified_at, '%d/%m/%Y %H:%M') AS modified_at
FROM fin_placements p
LEFT JOIN clean_merges m ON m.new_candidate_id = p.candidate_id
