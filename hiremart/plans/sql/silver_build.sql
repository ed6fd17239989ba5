WITH lists AS (
    SELECT 'ref_' || list_name, count(entry), count(entry), min(last_updated::TIMESTAMP), max(last_updated::TIMESTAMP)
    FROM (SELECT unnest(['office', 'industry', 'discipline', 'status', 'funnel_stage']) AS list_name)
    LEFT JOIN ref_lists USING (list_name)
    GROUP BY list_name
)
SELECT 'crm_status_history' AS source, (SELECT count(*) FROM crm_status_history) AS source_rows,
       count(*) AS clean_rows, min(modified_at) AS first_modified, max(modified_at) AS last_modified
FROM clean_status_history
UNION ALL
SELECT 'crm_candidate', (SELECT count(*) FROM crm_candidate), count(*), min(modified_at), max(modified_at)
FROM clean_candidates
UNION ALL
SELECT 'fin_transactions', (SELECT count(*) FROM fin_transactions), count(*), min(modified_at), max(modified_at)
FROM clean_transactions
UNION ALL SELECT 'crm_joborder', count(*), count(*), min(modified_at), max(modified_at) FROM clean_job_orders
UNION ALL SELECT 'crm_candidate_duplicates', count(*), count(*), min(modified_at), max(modified_at) FROM clean_merges
UNION ALL SELECT 'crm_company', count(*), count(*), min(modified_at), max(modified_at) FROM clean_companies
UNION ALL SELECT 'crm_user', count(*), count(*), min(modified_at), max(modified_at) FROM clean_users
UNION ALL SELECT 'fin_placements', count(*), count(*), min(modified_at), max(modified_at) FROM clean_placements
UNION ALL SELECT 'fin_targets', count(*), count(*), min(modified_at), max(modified_at) FROM clean_targets
UNION ALL
SELECT 'sec_user_team', count(*), count(*), min(last_updated::TIMESTAMP), max(last_updated::TIMESTAMP)
FROM sec_user_team
UNION ALL SELECT * FROM lists
UNION ALL
SELECT 'api_fx_rates', count(*), (SELECT count(*) FROM fx_daily_rates), NULL, NULL
FROM api_documents WHERE filename = 'fx_rates.json'
UNION ALL
SELECT 'api_bank_holidays', count(*), (SELECT count(*) FROM bank_holidays), NULL, NULL
FROM api_documents WHERE filename = 'bank_holidays.json'
