SELECT consultant_key, consultant_name, team,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(planned)::DECIMAL(28, 2) AS target_gbp,
       sum(net_amount_gbp) / nullif(sum(planned), 0) AS income_vs_target,
       sum(placement)::BIGINT AS placements, avg(is_fall_off) AS fall_off_rate
FROM fact_rows
JOIN dim_consultant USING (consultant_key)
WHERE fact IN ('fee', 'target', 'placement')
GROUP BY consultant_key, consultant_name, team
