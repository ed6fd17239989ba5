SELECT ['year_discipline', 'year', 'discipline', 'all'][1 + grouping(fiscal_year, discipline)] AS breakdown,
       fiscal_year, discipline, count(*) AS event_count, count(DISTINCT candidate_id) AS candidates
FROM fact_application_line
JOIN fiscal_days ON day_key = event_date_key
JOIN dim_vacancy USING (vacancy_key)
GROUP BY CUBE (fiscal_year, discipline)
HAVING count(*) > 0
