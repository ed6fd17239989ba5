SELECT joborder_id AS vacancy_key, ifnull(j.company_id, -1) AS client_key, ifnull(industry_key, -1) AS industry_key,
       ifnull(discipline_key, -1) AS discipline_key, ifnull(user_id, -1) AS consultant_key,
       ifnull(office_key, -1) AS office_key
FROM crm_joborder j
LEFT JOIN crm_company c ON c.company_id = j.company_id
LEFT JOIN dim_industry i ON i.sub_sector = c.sub_sector AND industry_key > 0
LEFT JOIN dim_discipline d ON d.discipline = j.discipline AND discipline_key > 0
LEFT JOIN crm_user ON user_id = recruiter
LEFT JOIN dim_office ON office_name = owning_office AND office_key > 0
