WITH sent AS (
    SELECT * FROM fact_application
    JOIN fiscal_days ON day_key = submitted_date_key
    JOIN dim_consultant USING (consultant_key)
), offered(slicer, choice, cv) AS (
    SELECT 'fiscal_year', fiscal_year, 1 FROM sent
    UNION ALL SELECT 'fiscal_quarter', fiscal_quarter, 1 FROM sent
    UNION ALL SELECT 'fiscal_period', fiscal_period, 1 FROM sent
    UNION ALL SELECT 'date', ifnull(day::VARCHAR, 'Unknown'), 1 FROM sent
    UNION ALL SELECT 'team', team, 1 FROM sent
    UNION ALL SELECT 'team_search', team, 1 FROM sent WHERE team ILIKE '%harrow%'
    UNION ALL SELECT 'consultant_office', consultant_office, 1 FROM sent
    UNION ALL SELECT 'consultant_office', consultant_office, NULL FROM dim_consultant
)
SELECT slicer, choice, count(cv) AS cvs_sent, row_number() OVER (PARTITION BY slicer ORDER BY choice) AS position
FROM offered
WHERE choice IS NOT NULL
GROUP BY slicer, choice
