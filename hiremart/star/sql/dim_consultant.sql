SELECT user_id AS consultant_key, first_name || ' ' || last_name AS consultant_name, first_name, last_name, email,
       title, team, office AS consultant_office, manager_user_id AS manager_key,
       (SELECT b.first_name || ' ' || b.last_name FROM clean_users b WHERE b.user_id = u.manager_user_id)
           AS manager_name,
       EXISTS (SELECT 1 FROM clean_users r WHERE r.manager_user_id = u.user_id) AS is_manager,
       hired_at::DATE AS start_date, left_at::DATE AS leave_date, left_at IS NULL AS is_active
FROM clean_users u
UNION ALL BY NAME
SELECT -1 AS consultant_key, u AS consultant_name, u AS first_name, u AS last_name, u AS title, u AS team,
       u AS consultant_office, false AS is_manager, false AS is_active
FROM (SELECT 'Unknown' AS u)
