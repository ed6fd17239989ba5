SELECT user_id, first_name, last_name, lower(email) AS email, title, office, team, manager_user_id,
       date_created::TIMESTAMP AS hired_at, date_left::TIMESTAMP AS left_at, date_modified::TIMESTAMP AS modified_at
FROM crm_user
