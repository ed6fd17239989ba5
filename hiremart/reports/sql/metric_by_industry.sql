SELECT (2 - bit_count(grouping(industry, sub_sector)))::INTEGER AS level, industry, sub_sector,
       count(*) AS cvs_sent, sum(is_placed)::BIGINT AS metric_value, avg(is_placed) AS share_of_cvs
FROM fact_application
JOIN dim_industry USING (industry_key)
GROUP BY ROLLUP (industry, sub_sector)
HAVING count(*) > 0
