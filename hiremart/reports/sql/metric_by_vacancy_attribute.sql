WITH labelled AS (
    SELECT 'discipline' AS attribute, discipline AS label, metric, hit
    FROM metric_rows JOIN dim_discipline USING (discipline_key)
    UNION ALL
    SELECT 'work_arrangement', work_arrangement, metric, hit
    FROM metric_rows JOIN dim_vacancy USING (vacancy_key)
)
SELECT attribute, metric, label, sum(hit)::BIGINT AS metric_value, avg(hit) AS share_of_cvs,
       row_number() OVER (PARTITION BY attribute, metric ORDER BY sum(hit) DESC, label NULLS LAST)::INTEGER AS position
FROM labelled
GROUP BY attribute, metric, label
