SELECT joborder_id AS vacancy_key, title AS job_title, job_status, ifnull(discipline, 'Unknown') AS discipline,
       work_arrangement, owning_office, city, country, openings, salary_text, salary_min, salary_max,
       currency_code AS salary_currency, created_at::DATE AS created_date, expected_start_date
FROM clean_job_orders
LEFT JOIN dim_office ON office_name = owning_office AND office_key > 0
UNION ALL BY NAME
SELECT -1 AS vacancy_key, u AS job_title, u AS job_status, u AS discipline, u AS work_arrangement,
       u AS owning_office, u AS city
FROM (SELECT 'Unknown' AS u)
