SELECT doc_no, currency, net_amount_local, net_amount_gbp,
       ((sign(cents) * ((2 * abs(cents) * bottom + top) // (2 * top)))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS at_invoice_rate_gbp,
       (net_amount_gbp - at_invoice_rate_gbp)::DECIMAL(18, 2) AS residue_gbp
FROM (SELECT *, (net_amount_local * 100)::HUGEINT AS cents FROM fact_fee_transaction)
LEFT JOIN rate_fractions ON rate_currency = currency AND rate_month = original_invoice_date_key // 100
WHERE doc_type = 'CRN' AND original_invoice_date_key <> -1
