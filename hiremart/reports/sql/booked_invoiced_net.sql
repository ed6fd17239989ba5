SELECT team, sum(placement)::BIGINT AS placements, sum(f.salary_gbp)::DECIMAL(28, 2) AS salary_gbp,
       sum(f.booked_fee_gbp)::DECIMAL(28, 2) AS booked_fee_gbp,
       sum(f.booked_fee_gbp) / nullif(sum(f.salary_gbp), 0) AS weighted_fee_rate,
       (sum(net_amount_gbp) FILTER (doc_type = 'INV'))::DECIMAL(28, 2) AS invoiced_gbp,
       (sum(net_amount_gbp) FILTER (doc_type = 'CRN'))::DECIMAL(28, 2) AS credited_gbp,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp
FROM fact_rows f
JOIN dim_consultant USING (consultant_key)
WHERE fact IN ('placement', 'fee')
GROUP BY team
