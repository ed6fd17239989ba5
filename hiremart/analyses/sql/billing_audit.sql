WITH billed AS (
    SELECT f.placement_ref, f.currency, booked_fee_local, p.start_date, count(doc_no) AS invoices,
           ifnull(sum(net_amount_local), 0)::DECIMAL(28, 2) AS invoiced_local, min(document_date) AS first_invoiced
    FROM fact_placement f
    JOIN clean_placements p USING (placement_ref)
    LEFT JOIN clean_transactions t ON t.placement_ref = f.placement_ref AND doc_type = 'INV'
    GROUP BY ALL
)
SELECT placement_ref, currency, booked_fee_local, invoices, invoiced_local,
       (invoiced_local - booked_fee_local)::DECIMAL(28, 2) AS difference_local,
       (first_invoiced - start_date)::INTEGER AS days_to_invoice,
       CASE WHEN invoices = 0 AND start_date IS NULL THEN 'no_start'
            WHEN invoices = 0 AND start_date >= DATE '2026-09-05' THEN 'not_due'
            WHEN invoices = 0 THEN 'unbilled'
            WHEN booked_fee_local IS NULL THEN 'unknown'
            WHEN invoiced_local < booked_fee_local THEN 'under'
            WHEN invoiced_local > booked_fee_local THEN 'over'
            WHEN days_to_invoice > 7 THEN 'late'
            ELSE 'ok'
       END AS verdict
FROM billed
