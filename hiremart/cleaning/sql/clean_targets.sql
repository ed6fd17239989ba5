SELECT user_id, (target_month || '-01')::DATE AS month_start, target_nfi_gbp::DECIMAL(18, 2) AS target_gbp,
       strptime(modified_at, '%d/%m/%Y %H:%M') AS modified_at
FROM fin_targets
