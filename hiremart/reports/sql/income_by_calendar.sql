WITH dated AS (
    SELECT year(day)::INTEGER AS calendar_year, 'Q' || quarter(day) AS calendar_quarter, monthname(day) AS month_name,
           day AS calendar_date, day_key, net_amount_gbp
    FROM fact_fee_transaction JOIN fiscal_days ON day_key = document_date_key
), totals AS (
    SELECT (4 - bit_count(grouping(calendar_year, calendar_quarter, month_name, calendar_date)))::INTEGER AS level,
           calendar_year, calendar_quarter, month_name, calendar_date, count(*) AS documents,
           sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, min(day_key) AS begins
    FROM dated
    GROUP BY ROLLUP (calendar_year, calendar_quarter, month_name, calendar_date)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (begins),
       row_number() OVER (
           PARTITION BY level, [calendar_year::VARCHAR, calendar_quarter, month_name][:greatest(level - 1, 0)]
           ORDER BY begins
       )::INTEGER AS position
FROM totals
