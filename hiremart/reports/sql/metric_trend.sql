SELECT (3 - grouping(fiscal_quarter) - grouping(fiscal_period))::INTEGER AS level,
       fiscal_year, fiscal_quarter, fiscal_period, metric, metric_order,
       sum(hit)::BIGINT AS metric_value, avg(hit) AS share_of_cvs
FROM metric_rows
JOIN fiscal_days ON day_key = submitted_date_key
GROUP BY metric, metric_order, fiscal_year, ROLLUP (fiscal_quarter, fiscal_period)
