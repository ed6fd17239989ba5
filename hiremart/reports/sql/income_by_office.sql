SELECT (3 - bit_count(grouping(region, office_name, office_city)))::INTEGER AS level,
       region, office_name, office_city AS city,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(planned)::DECIMAL(28, 2) AS target_gbp,
       sum(net_amount_gbp) / nullif(sum(planned), 0) AS income_vs_target, sum(placement)::BIGINT AS placements
FROM fact_rows
JOIN dim_office USING (office_key)
WHERE fact IN ('fee', 'target', 'placement')
GROUP BY ROLLUP (region, office_name, office_city)
HAVING count(*) > 0
