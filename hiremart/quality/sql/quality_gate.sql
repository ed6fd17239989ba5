WITH counted(family, severity, found) AS (
    SELECT 'check_not_null', severity, failures FROM check_not_null
    UNION ALL SELECT 'check_source_references', severity, failures FROM check_source_references
    UNION ALL SELECT 'check_unique', severity, failures FROM check_unique
    UNION ALL SELECT 'check_accepted_values', severity, failures FROM check_accepted_values
    UNION ALL SELECT 'check_star_references', severity, failures FROM check_star_references
    UNION ALL SELECT 'check_business_rules', 'warn', count(*) FROM check_business_rules
    UNION ALL SELECT 'check_fx_coverage', 'error', sum(documents) FROM check_fx_coverage WHERE NOT covered
    UNION ALL SELECT 'check_access_coverage', 'error', count(*) FROM check_access_coverage WHERE NOT ceo_can_see
    UNION ALL SELECT 'reconcile_facts', 'error', count(*) FROM reconcile_facts WHERE NOT matches
    UNION ALL SELECT 'reconcile_fees', 'error', count(*) FROM reconcile_fees WHERE NOT matches
)
SELECT family, severity, ifnull(sum(found), 0)::BIGINT AS failures, if(failures = 0, 'pass', severity) AS status,
       bool_and(status <> 'error') OVER () AS publishable
FROM counted
GROUP BY family, severity
