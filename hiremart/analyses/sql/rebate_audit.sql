WITH billed AS (
    SELECT placement_ref, weeks_worked,
           CASE WHEN is_fall_off = 0 THEN 0
                WHEN weeks_worked > 8 THEN 25
                WHEN weeks_worked > 4 THEN 50
                WHEN weeks_worked IS NOT NULL THEN 100
           END AS refund_pct,
           sum(if(doc_type = 'INV', net_amount_local, 0))::DECIMAL(28, 2) AS invoiced_local,
           sum(if(doc_type = 'CRN', -net_amount_local, 0))::DECIMAL(28, 2) AS credited_local
    FROM fact_placement
    LEFT JOIN clean_transactions USING (placement_ref)
    GROUP BY placement_ref, weeks_worked, is_fall_off
    HAVING is_fall_off = 1 OR bool_or(doc_type = 'CRN')
)
SELECT placement_ref, weeks_worked, refund_pct, invoiced_local,
       round(invoiced_local * refund_pct * 0.01, 2)::DECIMAL(28, 2) AS expected_local, credited_local,
       (credited_local - expected_local)::DECIMAL(28, 2) AS difference_local,
       CASE WHEN refund_pct IS NULL THEN 'unknown'
            WHEN credited_local = expected_local THEN 'ok'
            WHEN credited_local = 0 THEN 'missing'
            WHEN credited_local < expected_local THEN 'under'
            ELSE 'over'
       END AS verdict
FROM billed
