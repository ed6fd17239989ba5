SELECT TRY_CAST(member_key AS INTEGER) AS office_key, member_name AS office_name, group_name AS region,
       city AS office_city, currency_code
FROM lookup_dimensions
WHERE dimension = 'dim_office'
