SELECT candidate_id, joborder_id, count(placement_ref) AS finance_placements,
       min(a.placed_date_key) AS crm_date_key, min(p.placed_date_key) AS finance_date_key,
       CASE WHEN finance_placements = 0 THEN 'crm_only'
            WHEN count(is_placed) = 0 THEN 'no_application'
            WHEN crm_date_key IS NULL THEN 'finance_only'
            WHEN finance_placements >= 2 THEN 'booked_twice'
            WHEN bool_or(a.consultant_key <> p.consultant_key) THEN 'consultant_differs'
            WHEN bool_or(a.office_key <> p.office_key) THEN 'office_differs'
            ELSE 'matched'
       END AS outcome
FROM fact_application a
FULL JOIN fact_placement p USING (candidate_id, joborder_id)
GROUP BY candidate_id, joborder_id
HAVING crm_date_key IS NOT NULL OR finance_placements > 0
