WITH unknown AS (
    SELECT * FROM (
        UNPIVOT (
            SELECT 'fact_application' AS table_name, joborder_id, status_to, current_stage_key,
                   vacancy_key, client_key, industry_key, discipline_key, consultant_key, office_key
            FROM fact_application
            JOIN (
                SELECT candidate_id, joborder_id, last(status_to ORDER BY event_at, history_id) AS status_to
                FROM clean_status_history
                GROUP BY ALL
            ) USING (candidate_id, joborder_id)
            UNION ALL BY NAME
            SELECT 'fact_application_line' AS table_name, l.* EXCLUDE (event_date_key), status_to, status_from
            FROM fact_application_line l
            JOIN clean_status_history USING (history_id)
            UNION ALL BY NAME
            SELECT 'fact_placement' AS table_name, placement_ref, joborder_id, booked_fee_gbp AS amount,
                   vacancy_key, client_key, industry_key, discipline_key, consultant_key, office_key
            FROM fact_placement
            UNION ALL BY NAME
            SELECT 'fact_fee_transaction' AS table_name, placement_ref, joborder_id, net_amount_gbp AS amount,
                   vacancy_key, client_key, industry_key, discipline_key, consultant_key, office_key
            FROM fact_fee_transaction
        ) ON COLUMNS('_key$')::BIGINT INTO NAME key_column VALUE member
    )
    WHERE member = -1
),
causes(table_name, key_column, cause, amount) AS (
    SELECT table_name, key_column, CASE
        WHEN key_column = 'status_from_key' THEN ['crm_status_history.status_from', status_from::VARCHAR]
        WHEN key_column IN ('status_to_key', 'current_stage_key')
            THEN ['crm_status_history.status_to', status_to::VARCHAR]
        WHEN table_name = 'fact_fee_transaction' AND p.placement_ref IS NULL
            THEN ['fin_transactions.placement_ref', u.placement_ref]
        WHEN p.placement_ref IS NOT NULL AND key_column = 'consultant_key'
            THEN ['fin_placements.consultant_user_id', consultant_user_id::VARCHAR]
        WHEN p.placement_ref IS NOT NULL AND key_column = 'office_key'
            THEN ['fin_placements.booking_office', booking_office]
        WHEN p.placement_ref IS NOT NULL AND j.joborder_id IS NULL
            THEN ['fin_placements.joborder_id', u.joborder_id::VARCHAR]
        WHEN j.joborder_id IS NULL THEN ['crm_status_history.joborder_id', u.joborder_id::VARCHAR]
        WHEN key_column = 'consultant_key' THEN ['crm_joborder.recruiter', recruiter::VARCHAR]
        WHEN key_column = 'office_key' THEN ['crm_joborder.owning_office', owning_office]
        WHEN key_column = 'discipline_key' THEN ['crm_joborder.discipline', discipline]
        WHEN c.company_id IS NULL THEN ['crm_joborder.company_id', j.company_id::VARCHAR]
        ELSE ['crm_company.sub_sector', sub_sector]
    END, amount
    FROM unknown u
    LEFT JOIN fin_placements p ON p.placement_ref = u.placement_ref
    LEFT JOIN crm_joborder j ON j.joborder_id = u.joborder_id
    LEFT JOIN crm_company c ON c.company_id = j.company_id
    UNION ALL
    SELECT 'fact_target', unnest(['consultant_key', 'office_key']), ['fin_targets.user_id', user_id::VARCHAR],
           target_gbp
    FROM clean_targets
    ANTI JOIN crm_user USING (user_id)
    UNION ALL
    SELECT 'fact_target', 'office_key', ['crm_user.office', office], target_gbp
    FROM clean_targets
    JOIN crm_user USING (user_id)
    ANTI JOIN ref_lists ON list_name = 'office' AND entry = office
)
SELECT table_name, key_column, cause[1] AS source_column, cause[2] AS source_value, count(*) AS fact_rows,
       sum(amount)::DECIMAL(28, 2) AS amount_gbp
FROM causes
GROUP BY ALL
