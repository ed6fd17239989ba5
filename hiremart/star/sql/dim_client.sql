SELECT company_id AS client_key, company_name AS client_name, city AS client_city, country AS client_country,
       industry AS client_industry, sub_sector AS client_sub_sector, created_at::DATE AS client_since_date
FROM clean_companies
UNION ALL BY NAME
SELECT -1 AS client_key, u AS client_name, u AS client_city, u AS client_industry, u AS client_sub_sector
FROM (SELECT 'Unknown' AS u)
