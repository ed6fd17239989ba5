WITH posted AS (
    SELECT *, strftime(document_date, '%Y%m%d')::INTEGER AS day_key, (net_amount_local * 100)::HUGEINT AS cents
    FROM clean_transactions
)
SELECT doc_no, doc_type, placement_ref, candidate_id, joborder_id,
       ifnull(COLUMNS('^(vacancy|client|industry|discipline|consultant|office)_key$'), -1),
       day_key AS document_date_key,
       CASE WHEN doc_type = 'INV' THEN day_key
            WHEN placement_ref IS NULL THEN -1
            ELSE ifnull(min(day_key) FILTER (doc_type = 'INV') OVER (PARTITION BY placement_ref), -1)
       END AS original_invoice_date_key,
       d.currency, net_amount_local,
       ((sign(cents) * ((2 * abs(cents) * bottom + top) // (2 * top)))::BIGINT * 0.01)::DECIMAL(18, 2) AS net_amount_gbp
FROM posted d
LEFT JOIN fact_placement USING (placement_ref)
LEFT JOIN rate_fractions ON rate_currency = d.currency AND rate_month = day_key // 100
