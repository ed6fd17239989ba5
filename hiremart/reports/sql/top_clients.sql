WITH earned AS (
    SELECT ifnull(fiscal_year, 'All') AS span, client_key,
           sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(placement)::BIGINT AS placements
    FROM fact_rows
    GROUP BY client_key, ROLLUP (fiscal_year)
    HAVING income_gbp IS NOT NULL
)
SELECT span AS fiscal_year,
       row_number() OVER (PARTITION BY span ORDER BY income_gbp DESC, client_key)::INTEGER AS position,
       client_key, client_name, income_gbp, placements
FROM earned
LEFT JOIN dim_client USING (client_key)
QUALIFY position <= 10
