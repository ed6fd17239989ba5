WITH observed AS (
    SELECT holiday_date, min(holiday_name) AS holiday_name
    FROM bank_holidays
    WHERE division = 'england-and-wales'
    GROUP BY holiday_date
), weeks AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY fiscal_year ORDER BY yearweek(day))::INTEGER AS of_year,
           dense_rank() OVER (PARTITION BY fiscal_year, fiscal_quarter ORDER BY yearweek(day))::INTEGER AS of_quarter,
           dense_rank() OVER (PARTITION BY fiscal_year, fiscal_period ORDER BY yearweek(day))::INTEGER AS of_period
    FROM fiscal_days
    LEFT JOIN observed ON holiday_date = day
    WHERE day BETWEEN DATE '2022-04-01' AND DATE '2028-03-31'
)
SELECT day_key AS date_key, day AS calendar_date, strftime(day, '%u')::INTEGER AS day_of_week_number,
       strftime(day, '%A') AS day_name, strftime(day, '%a') AS day_name_short,
       day_of_week_number > 5 AS is_weekend, holiday_date IS NOT NULL AS is_bank_holiday,
       holiday_name AS bank_holiday_name, NOT (is_weekend OR is_bank_holiday) AS is_working_day,
       day_key // 10000 AS calendar_year, quarter(day)::INTEGER AS calendar_quarter_number,
       'Q' || quarter(day) AS calendar_quarter, day_key // 100 % 100 AS month_number,
       strftime(day, '%B') AS month_name, strftime(day, '%b') AS month_name_short,
       strftime(day, '%b %Y') AS year_month, day_key // 100 AS year_month_key,
       strftime(day, '%Y-%m-01')::DATE AS month_start_date,
       strftime(day, '%G')::INTEGER AS iso_year, strftime(day, '%V')::INTEGER AS iso_week_number,
       strftime(day, '%G-W%V') AS iso_year_week, strftime(day, 'W%V') AS iso_week_name,
       day + 1 - day_of_week_number AS week_start_date,
       fiscal_year_number, fiscal_year, fiscal_quarter[3:]::INTEGER AS fiscal_quarter_number, fiscal_quarter,
       fiscal_period[2:]::INTEGER AS fiscal_period_number, fiscal_period,
       (fiscal_year_number || fiscal_period[2:])::INTEGER AS fiscal_year_period_key,
       of_year AS fiscal_week_number, printf('FW%02d', of_year) AS fiscal_week_name,
       of_quarter AS fiscal_week_of_quarter, of_period AS fiscal_week_of_period,
       min(day) OVER (PARTITION BY fiscal_year) AS fiscal_year_start_date
FROM weeks
UNION ALL BY NAME
SELECT -1 AS date_key, 'Unk' AS day_name_short, 'Unk' AS month_name_short, u AS day_name, u AS calendar_quarter,
       u AS month_name, u AS year_month, u AS iso_year_week, u AS iso_week_name, u AS fiscal_year,
       u AS fiscal_quarter, u AS fiscal_period, u AS fiscal_week_name
FROM (SELECT 'Unknown' AS u)
