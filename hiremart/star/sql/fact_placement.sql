-- Money is in integers: round(a / b) is sign(a) * floor((2 * abs(a) + b) / (2 * b)).
WITH booked AS (
    SELECT *, (salary * 100)::HUGEINT AS pay, pay * (fee_pct * 100)::HUGEINT AS fee
    FROM clean_placements
    LEFT JOIN rate_fractions ON rate_currency = currency AND rate_month = strftime(placed_date, '%Y%m')::INTEGER
), offers AS (
    SELECT candidate_id, joborder_id, min(event_at)::DATE AS offered
    FROM clean_status_history
    WHERE status_to = 600
    GROUP BY ALL
)
SELECT placement_ref, candidate_id, joborder_id,
       ifnull(k.vacancy_key, -1) AS vacancy_key, ifnull(k.client_key, -1) AS client_key,
       ifnull(k.industry_key, -1) AS industry_key, ifnull(k.discipline_key, -1) AS discipline_key,
       ifnull(u.user_id, -1) AS consultant_key, ifnull(o.office_key, -1) AS office_key,
       strftime(placed_date, '%Y%m%d')::INTEGER AS placed_date_key,
       strftime(b.start_date, '%Y%m%d')::INTEGER AS start_date_key,
       strftime(leave_date, '%Y%m%d')::INTEGER AS leave_date_key,
       currency, b.salary AS salary_local, fee_pct,
       ((sign(fee) * ((abs(fee) + 5000) // 10000))::BIGINT * 0.01)::DECIMAL(18, 2) AS booked_fee_local,
       ((sign(pay) * ((2 * abs(pay) * bottom + top) // (2 * top)))::BIGINT * 0.01)::DECIMAL(18, 2) AS salary_gbp,
       ((sign(fee) * ((abs(fee) * bottom + 5000 * top) // (10000 * top)))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS booked_fee_gbp,
       if(leave_date IS NULL, 0, 1) AS is_fall_off,
       (trunc((leave_date - b.start_date) / 7) + 1)::INTEGER AS weeks_worked,
       (offered - j.date_created::TIMESTAMP::DATE)::INTEGER AS days_to_fill, can_relocate
FROM booked b
LEFT JOIN offers USING (candidate_id, joborder_id)
LEFT JOIN crm_joborder j USING (joborder_id)
LEFT JOIN clean_candidates USING (candidate_id)
LEFT JOIN vacancy_keys k ON k.vacancy_key = joborder_id
LEFT JOIN crm_user u ON u.user_id = consultant_user_id
LEFT JOIN dim_office o ON o.office_name = booking_office AND o.office_key > 0
