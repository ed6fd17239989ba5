SELECT lower(user_email) AS email, team, role_description
FROM sec_user_team
