-- The saved request. The filter on work arrangement does not reach targets.
SELECT d.fiscal_year, region, sum(cv)::BIGINT AS cvs_sent, avg(reached_interview) AS cv_to_interview,
       sum(placement)::BIGINT AS placements,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(planned)::DECIMAL(28, 2) AS target_gbp,
       sum(net_amount_gbp) / nullif(sum(planned), 0) AS income_vs_target
FROM fact_rows f
JOIN fiscal_days d ON d.day_key = ifnull(original_invoice_date_key, f.day_key)
JOIN dim_office USING (office_key)
JOIN dim_consultant USING (consultant_key)
LEFT JOIN dim_vacancy USING (vacancy_key)
WHERE (fact = 'target' OR work_arrangement IN ('Hybrid', 'Remote'))
  AND team IN (SELECT team FROM access_list WHERE email = 'ceo@example.com')
  AND coalesce(cv, placement, net_amount_gbp, planned) IS NOT NULL
GROUP BY d.fiscal_year, region
