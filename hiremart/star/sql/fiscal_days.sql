-- The fiscal labels of any day, far beyond the range of the date dimension.
WITH days AS (
    SELECT range::DATE AS day, (range - INTERVAL 3 MONTH)::DATE AS shifted
    FROM range(DATE '2010-01-01', DATE '2040-01-01', INTERVAL 1 DAY)
)
SELECT strftime(day, '%Y%m%d')::INTEGER AS day_key, day, year(shifted)::INTEGER AS fiscal_year_number,
       strftime(shifted, 'FY%y/') || strftime(shifted + INTERVAL 1 YEAR, '%y') AS fiscal_year,
       'FQ' || quarter(shifted) AS fiscal_quarter, strftime(shifted, 'P%m') AS fiscal_period
FROM days
UNION ALL
SELECT -1, NULL, NULL, 'Unknown', 'Unknown', 'Unknown'
