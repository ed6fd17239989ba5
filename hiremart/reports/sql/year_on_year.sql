WITH years AS (
    SELECT office_key, fiscal_year_number, sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp
    FROM fact_fee_transaction JOIN fiscal_days ON day_key = document_date_key
    GROUP BY ALL
)
SELECT y.*, p.income_gbp AS previous_gbp, (y.income_gbp - p.income_gbp)::DECIMAL(28, 2) AS change_gbp,
       change_gbp / nullif(previous_gbp, 0) AS change_ratio,
       y.fiscal_year_number NOT BETWEEN 2023 AND 2025 AS is_partial,
       y.fiscal_year_number NOT BETWEEN 2024 AND 2026 AS previous_is_partial
FROM years y
LEFT JOIN years p ON p.office_key = y.office_key AND p.fiscal_year_number = y.fiscal_year_number - 1
