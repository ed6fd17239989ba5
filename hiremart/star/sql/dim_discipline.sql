SELECT member_key AS discipline_key, member_name AS discipline
FROM lookup_dimensions
WHERE dimension = 'dim_discipline'
