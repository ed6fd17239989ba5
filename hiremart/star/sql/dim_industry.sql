SELECT member_key AS industry_key, member_name AS sub_sector, group_name AS industry
FROM lookup_dimensions
WHERE dimension = 'dim_industry'
