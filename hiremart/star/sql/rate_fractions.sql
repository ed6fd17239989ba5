-- Each month's mean rate as the exact fraction top / bottom, in 128-bit integers.
SELECT strftime(rate_date, '%Y%m')::INTEGER AS rate_month, currency AS rate_currency,
       sum(round(rate_per_gbp * 1e9)::HUGEINT) AS top, count(rate_per_gbp) * 1000000000::HUGEINT AS bottom
FROM fx_daily_rates
GROUP BY 1, 2
UNION
SELECT strftime(rate_date, '%Y%m')::INTEGER, 'GBP', 1, 1
FROM fx_daily_rates
