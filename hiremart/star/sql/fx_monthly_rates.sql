SELECT date_trunc('month', rate_date)::DATE AS month_start, currency,
       strftime(rate_date, '%Y%m')::INTEGER AS year_month_key,
       avg(rate_per_gbp) AS rate_per_gbp, count(*)::INTEGER AS days_used
FROM fx_daily_rates
GROUP BY 1, 2, 3
UNION
SELECT date_trunc('month', rate_date)::DATE, 'GBP', strftime(rate_date, '%Y%m')::INTEGER, 1, NULL
FROM fx_daily_rates
