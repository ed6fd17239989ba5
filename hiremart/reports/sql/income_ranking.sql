WITH members(ranking, member_key, member_name, amount) AS (
    SELECT 'office', office_key, office_name, net_amount_gbp
    FROM fact_fee_transaction JOIN dim_office USING (office_key)
    UNION ALL
    SELECT 'industry', industry_key, sub_sector, net_amount_gbp
    FROM fact_fee_transaction JOIN dim_industry USING (industry_key)
    UNION ALL
    SELECT 'consultant', consultant_key, consultant_name, net_amount_gbp
    FROM fact_fee_transaction JOIN dim_consultant USING (consultant_key)
)
SELECT ranking, member_key, member_name, sum(amount)::DECIMAL(28, 2) AS income_gbp,
       row_number() OVER (PARTITION BY ranking ORDER BY sum(amount) DESC NULLS LAST, member_key) AS position
FROM members
GROUP BY ranking, member_key, member_name
