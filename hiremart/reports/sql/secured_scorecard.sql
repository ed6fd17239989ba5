SELECT DISTINCT email AS viewer, s.*
FROM consultant_scorecard s
JOIN access_list g ON g.team = s.team
WHERE email IN ('ceo@example.com', 'isles.lead@example.com', 'stranger@example.com')
