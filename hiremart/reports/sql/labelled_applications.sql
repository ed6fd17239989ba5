-- Each application with the attributes of the detail table, and its office's region.
SELECT job_title, job_status, work_arrangement, expected_start_date, d.discipline, client_name, industry, sub_sector,
       can_relocate, consultant_name, team, consultant_office, region, a AS application
FROM fact_application a
JOIN dim_vacancy USING (vacancy_key)
JOIN dim_discipline d USING (discipline_key)
JOIN dim_industry USING (industry_key)
JOIN dim_consultant USING (consultant_key)
JOIN dim_office USING (office_key)
LEFT JOIN dim_client USING (client_key)
