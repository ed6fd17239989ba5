WITH measured(table_name, row_count, unknown_rows, amount) AS (
    SELECT dimension, count(*), count(*) FILTER (member_key = -1), NULL FROM lookup_dimensions GROUP BY dimension
    UNION ALL SELECT 'dim_date', count(*), count(*) FILTER (date_key = -1), NULL FROM dim_date
    UNION ALL SELECT 'dim_consultant', count(*), count(*) FILTER (-1 IN (consultant_key, manager_key)), NULL
              FROM dim_consultant
    UNION ALL SELECT 'dim_client', count(*), count(*) FILTER (client_key = -1), NULL FROM dim_client
    UNION ALL SELECT 'dim_vacancy', count(*), count(*) FILTER (vacancy_key = -1), NULL FROM dim_vacancy
    UNION ALL SELECT 'fx_monthly_rates', count(*), 0, NULL FROM fx_monthly_rates
    UNION ALL SELECT 'access_list', count(*), 0, NULL FROM access_list
    UNION ALL SELECT 'fact_application', count(*), count(*) FILTER (-1 IN [*COLUMNS('_key$')]), NULL
              FROM fact_application
    UNION ALL SELECT 'fact_application_line', count(*), count(*) FILTER (-1 IN [*COLUMNS('_key$')]), NULL
              FROM fact_application_line
    UNION ALL SELECT 'fact_placement', count(*), count(*) FILTER (-1 IN [*COLUMNS('_key$')]), sum(booked_fee_gbp)
              FROM fact_placement
    UNION ALL SELECT 'fact_fee_transaction', count(*), count(*) FILTER (-1 IN [*COLUMNS('_key$')]), sum(net_amount_gbp)
              FROM fact_fee_transaction
    UNION ALL SELECT 'fact_target', count(*), count(*) FILTER (-1 IN [*COLUMNS('_key$')]), sum(target_gbp)
              FROM fact_target
)
SELECT table_name, row_count, unknown_rows, amount::DECIMAL(28, 2) AS amount_gbp
FROM measured
