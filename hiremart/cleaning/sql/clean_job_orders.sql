WITH numbers AS (
    SELECT joborder_id, unnest(regexp_extract_all(replace(salary, ',', ''), '[0-9]+k?')) AS written
    FROM crm_joborder
), ranges AS (
    SELECT joborder_id,
           min(replace(written, 'k', '000')::DECIMAL(18, 2)) AS salary_min,
           max(replace(written, 'k', '000')::DECIMAL(18, 2)) AS salary_max
    FROM numbers
    GROUP BY joborder_id
)
SELECT joborder_id, company_id, recruiter AS recruiter_id, owner AS owner_id, title, status AS job_status,
       discipline, work_arrangement, owning_office, city, country, openings::INTEGER AS openings,
       salary AS salary_text, salary_min, salary_max, start_date::TIMESTAMP::DATE AS expected_start_date,
       date_created::TIMESTAMP AS created_at, date_modified::TIMESTAMP AS modified_at
FROM crm_joborder
LEFT JOIN ranges USING (joborder_id)
