WITH versions AS (
    SELECT 'now' AS version, candidate_id, joborder_id, event_at, status_to FROM clean_status_history
    UNION ALL
    SELECT 'then', ifnull(old_candidate_id, source_candidate_id), joborder_id, event_at, status_to
    FROM clean_status_history
    LEFT JOIN clean_merges m ON new_candidate_id = source_candidate_id AND m.modified_at < TIMESTAMP '2025-04-01'
), snapshots AS (
    SELECT version, candidate_id, joborder_id, {
               event_count: count(*),
               submitted_date_key: ifnull(min(day_key) FILTER (status_to = 400), -1),
               interview_date_key: min(day_key) FILTER (status_to = 500),
               offer_date_key: min(day_key) FILTER (status_to = 600),
               placed_date_key: min(day_key) FILTER (status_to = 800),
               exit_date_key: min(day_key) FILTER (status_to NOT IN (400, 500, 600, 800))
           } AS figures
    FROM (SELECT *, strftime(event_at, '%Y%m%d')::INTEGER AS day_key FROM versions)
    GROUP BY version, candidate_id, joborder_id
)
SELECT candidate_id, joborder_id,
       CASE WHEN count(*) = 2 THEN 'update' WHEN min(version) = 'now' THEN 'insert' ELSE 'delete' END AS action,
       unnest(first(figures ORDER BY version))
FROM snapshots
GROUP BY candidate_id, joborder_id
HAVING count(*) = count(DISTINCT figures)
