SELECT ifnull(u.user_id, -1) AS consultant_key, ifnull(office_key, -1) AS office_key,
       strftime(month_start, '%Y%m%d')::INTEGER AS date_key, target_gbp
FROM clean_targets t
LEFT JOIN crm_user u ON u.user_id = t.user_id
LEFT JOIN dim_office ON office_name = u.office AND office_key > 0
