WITH views AS (
    SELECT document_date_key AS day_key, net_amount_gbp AS as_posted FROM fact_fee_transaction
    UNION ALL BY NAME
    SELECT original_invoice_date_key AS day_key, net_amount_gbp AS moved_back FROM fact_fee_transaction
)
SELECT fiscal_year, fiscal_period,
       sum(as_posted)::DECIMAL(28, 2) AS ledger_gbp, sum(moved_back)::DECIMAL(28, 2) AS attributed_gbp,
       (ifnull(sum(moved_back), 0) - ifnull(sum(as_posted), 0))::DECIMAL(28, 2) AS shift_gbp
FROM views
JOIN fiscal_days USING (day_key)
GROUP BY fiscal_year, fiscal_period
