SELECT TRY_CAST(member_key AS INTEGER) AS stage_key, group_name AS funnel_stage, sort_order AS funnel_stage_order
FROM lookup_dimensions
WHERE dimension = 'dim_stage'
