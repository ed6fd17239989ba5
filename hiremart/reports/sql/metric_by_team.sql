SELECT (3 - bit_count(grouping(consultant_office, team, consultant_key)))::INTEGER AS level,
       consultant_office, team, consultant_key, consultant_name,
       count(*) AS cvs_sent, sum(reached_interview)::BIGINT AS metric_value, avg(reached_interview) AS share_of_cvs
FROM fact_application
JOIN dim_consultant USING (consultant_key)
GROUP BY ROLLUP (consultant_office, team, (consultant_key, consultant_name))
HAVING count(*) > 0
