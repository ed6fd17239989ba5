SELECT if(grouping(fiscal_year) = 1, 'All', fiscal_year) AS fiscal_year, fiscal_period,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(planned)::DECIMAL(28, 2) AS target_gbp,
       sum(net_amount_gbp) / nullif(sum(planned), 0) AS income_vs_target
FROM fact_rows
WHERE fact IN ('fee', 'target')
GROUP BY fiscal_period, ROLLUP (fact_rows.fiscal_year)
