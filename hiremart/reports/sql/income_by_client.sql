SELECT (3 - bit_count(grouping(client_industry, client_sub_sector, client_key)))::INTEGER AS level,
       client_industry, client_sub_sector, client_key, client_name,
       sum(cv)::BIGINT AS cvs_sent, sum(placement)::BIGINT AS placements,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp
FROM fact_rows
LEFT JOIN dim_client USING (client_key)
WHERE fact IN ('application', 'placement', 'fee')
GROUP BY ROLLUP (client_industry, client_sub_sector, (client_key, client_name))
HAVING count(*) > 0
