SELECT if(grouping(fiscal_year) = 1, 'All', fiscal_year) AS fiscal_year,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(placement)::BIGINT AS placements,
       avg(reached_interview) AS cv_to_interview,
       sum(net_amount_gbp) / nullif(sum(planned), 0) AS income_vs_target, avg(days_to_fill) AS avg_days_to_fill
FROM fact_rows
WHERE fact <> 'line'
GROUP BY ROLLUP (fact_rows.fiscal_year)
