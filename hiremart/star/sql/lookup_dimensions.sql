SELECT 'dim_office' AS dimension, rank() OVER (ORDER BY entry) AS member_key, entry AS member_name,
       region AS group_name, region_sort_order::INTEGER AS sort_order, city, currency_code,
       NULL::DATE AS valid_from, NULL::DATE AS valid_to, NULL::VARCHAR AS stage_type
FROM ref_lists WHERE list_name = 'office'
UNION ALL
SELECT 'dim_industry', entry_id, entry, industry, industry_id::INTEGER, NULL, NULL,
       valid_from::DATE, valid_to::DATE, NULL
FROM ref_lists WHERE list_name = 'industry'
UNION ALL
SELECT 'dim_discipline', entry_id, entry, NULL, NULL, NULL, NULL, valid_from::DATE, valid_to::DATE, NULL
FROM ref_lists WHERE list_name = 'discipline'
UNION ALL
SELECT 'dim_stage', s.entry::BIGINT, s.short_description, f.funnel_stage, f.funnel_stage_order::INTEGER,
       NULL, NULL, NULL, NULL, f.stage_type
FROM ref_lists s JOIN ref_lists f USING (entry)
WHERE s.list_name = 'status' AND f.list_name = 'funnel_stage'
UNION ALL
VALUES ('dim_office', -1, 'Unknown', 'Unknown', 99, 'Unknown', NULL, NULL, NULL, NULL),
       ('dim_industry', -1, 'Unknown', 'Unknown', 99, NULL, NULL, NULL, NULL, NULL),
       ('dim_discipline', -1, 'Unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL),
       ('dim_stage', -1, 'Unknown status', 'Unknown exit', 7, NULL, NULL, NULL, NULL, 'Exit')
