SELECT placement_ref, client_name, consultant_name, strptime(placed_date_key::VARCHAR, '%Y%m%d')::DATE AS placed_date,
       booked_fee_gbp, is_fall_off
FROM fact_placement
JOIN dim_consultant USING (consultant_key)
LEFT JOIN dim_client USING (client_key)
