WITH styles(column_name, pattern) AS (
    VALUES ('crm_status_history.event_date', '%Y-%m-%d %H:%M:%S'),
           ('crm_status_history.date_modified', '%Y-%m-%d %H:%M:%S'),
           ('crm_joborder.start_date', '%Y-%m-%d %H:%M:%S'),
           ('crm_joborder.date_created', '%Y-%m-%d %H:%M:%S'),
           ('crm_user.date_created', '%Y-%m-%d %H:%M:%S'),
           ('crm_user.date_left', '%Y-%m-%d %H:%M:%S'),
           ('fin_placements.date_placed', '%d/%m/%Y'),
           ('fin_placements.start_date', '%d/%m/%Y'),
           ('fin_placements.leave_date', '%d/%m/%Y'),
           ('fin_placements.modified_at', '%d/%m/%Y %H:%M'),
           ('fin_transactions.doc_date', '%d/%m/%Y'),
           ('fin_transactions.modified_at', '%d/%m/%Y %H:%M'),
           ('fin_targets.target_month', '%Y-%m')
), cells(cell_of, written) AS (
    SELECT 'crm_status_history.event_date', event_date FROM crm_status_history
    UNION ALL SELECT 'crm_status_history.date_modified', date_modified FROM crm_status_history
    UNION ALL SELECT 'crm_joborder.start_date', start_date FROM crm_joborder
    UNION ALL SELECT 'crm_joborder.date_created', date_created FROM crm_joborder
    UNION ALL SELECT 'crm_user.date_created', date_created FROM crm_user
    UNION ALL SELECT 'crm_user.date_left', date_left FROM crm_user
    UNION ALL SELECT 'fin_placements.date_placed', date_placed FROM fin_placements
    UNION ALL SELECT 'fin_placements.start_date', start_date FROM fin_placements
    UNION ALL SELECT 'fin_placements.leave_date', leave_date FROM fin_placements
    UNION ALL SELECT 'fin_placements.modified_at', modified_at FROM fin_placements
    UNION ALL SELECT 'fin_transactions.doc_date', doc_date FROM fin_transactions
    UNION ALL SELECT 'fin_transactions.modified_at', modified_at FROM fin_transactions
    UNION ALL SELECT 'fin_targets.target_month', target_month FROM fin_targets
)
SELECT column_name,
       count(cell_of) - count(written) AS null_values,
       count(moment) AS readable_values,
       count(written) - count(moment) AS unreadable_values,
       min(moment) AS earliest,
       max(moment) AS latest
FROM (
    SELECT *, CASE pattern
                  WHEN '%Y-%m-%d %H:%M:%S' THEN try_strptime(written, '%Y-%m-%d %H:%M:%S')
                  WHEN '%d/%m/%Y %H:%M' THEN try_strptime(written, '%d/%m/%Y %H:%M')
                  WHEN '%d/%m/%Y' THEN try_strptime(written, '%d/%m/%Y')
                  ELSE try_strptime(written, '%Y-%m')
              END AS moment
    FROM styles LEFT JOIN cells ON cell_of = column_name
)
GROUP BY column_name
