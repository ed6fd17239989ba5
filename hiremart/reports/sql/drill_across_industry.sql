WITH spread AS (
    SELECT fiscal_year, industry, cv, line, placement, net_amount_gbp
    FROM fact_rows JOIN dim_industry USING (industry_key)
    UNION ALL BY NAME
    SELECT fiscal_year, planned, unnest((SELECT list(DISTINCT industry) FROM dim_industry)) AS industry
    FROM fact_rows WHERE fact = 'target'
)
SELECT fiscal_year, industry, sum(cv)::BIGINT AS cvs_sent, sum(line)::BIGINT AS status_changes,
       sum(placement)::BIGINT AS placements,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(planned)::DECIMAL(28, 2) AS target_gbp,
       sum(net_amount_gbp) / nullif(sum(planned), 0) AS income_vs_target
FROM spread
WHERE coalesce(cv, line, placement, net_amount_gbp, planned) IS NOT NULL
GROUP BY fiscal_year, industry
