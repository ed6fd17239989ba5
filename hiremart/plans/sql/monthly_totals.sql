WITH dated AS (
    UNPIVOT (
        SELECT 1 AS fact, * FROM fact_application
        UNION ALL BY NAME SELECT 2 AS fact, * FROM fact_application_line
        UNION ALL BY NAME SELECT 3 AS fact, * FROM fact_placement
        UNION ALL BY NAME SELECT 4 AS fact, * FROM fact_fee_transaction
        UNION ALL BY NAME SELECT 5 AS fact, * FROM fact_target
    ) ON ifnull(COLUMNS('date_key$'), -100) INTO NAME date_role VALUE day_key
),
months AS (
    SELECT *, (fact, date_role, day_key // 100) AS month
    FROM dated
    WHERE list_contains([
        ['submitted_date_key', 'interview_date_key', 'offer_date_key', 'placed_date_key', 'exit_date_key'],
        ['event_date_key'],
        ['placed_date_key', 'start_date_key', 'leave_date_key'],
        ['document_date_key', 'original_invoice_date_key'],
        ['date_key']
    ][fact], date_role)
),
sizes(table_name, row_count) AS (
    SELECT 'monthly_by_market', count(DISTINCT (month, industry_key, discipline_key, office_key)) FROM months
    UNION ALL SELECT 'monthly_by_consultant', count(DISTINCT (month, consultant_key, office_key)) FROM months
)
SELECT *, (SELECT nullif(count(*), 0) FROM fact_application) AS cvs_sent,
       (SELECT nullif(count(*), 0) FROM fact_application_line) AS status_changes,
       (SELECT nullif(count(*), 0) FROM fact_placement) AS placements,
       (SELECT sum(net_amount_gbp)::DECIMAL(28, 2) FROM fact_fee_transaction) AS income_gbp,
       (SELECT sum(target_gbp)::DECIMAL(28, 2) FROM fact_target) AS target_gbp
FROM sizes
