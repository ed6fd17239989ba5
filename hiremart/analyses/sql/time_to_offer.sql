SELECT (2 - grouping(discipline))::INTEGER AS level, work_arrangement, discipline, count(*) AS placements,
       count(days_to_fill) AS measured, avg(days_to_fill) AS avg_days_to_offer
FROM fact_placement
JOIN dim_vacancy USING (vacancy_key)
GROUP BY work_arrangement, ROLLUP (discipline)
