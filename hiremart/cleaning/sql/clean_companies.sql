SELECT company_id, name AS company_name, city, country, owner AS owner_id, industry, sub_sector,
       date_created::TIMESTAMP AS created_at, date_modified::TIMESTAMP AS modified_at
FROM crm_company
