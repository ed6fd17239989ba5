WITH viewers(viewer) AS (VALUES ('ceo@example.com'), ('isles.lead@example.com'), ('stranger@example.com')),
visible AS (
    SELECT DISTINCT viewer, consultant_key, c.team, consultant_office, start_date, leave_date
    FROM viewers
    JOIN access_list g ON g.email = viewer
    JOIN dim_consultant c ON c.team = g.team
),
offers AS (
    SELECT viewer, 2 - bit_count(grouping(industry, sub_sector)) AS level, industry, sub_sector, sum(reached_offer) AS n
    FROM fact_application
    JOIN visible USING (consultant_key)
    JOIN dim_industry USING (industry_key)
    WHERE submitted_date_key BETWEEN 20250401 AND 20260331
    GROUP BY viewer, ROLLUP (industry, sub_sector)
),
seen_filled AS (SELECT viewer, joborder_id FROM fact_placement JOIN visible USING (consultant_key)),
mature AS (
    SELECT viewer, ifnull(discipline, 'Unknown') AS discipline,
           (viewer, joborder_id) IN (SELECT (viewer, joborder_id) FROM seen_filled) AS filled
    FROM clean_job_orders
    JOIN vacancy_keys ON vacancy_key = joborder_id
    JOIN visible USING (consultant_key)
    WHERE created_at::DATE <= DATE '2026-05-15'
),
readings AS (
    SELECT viewer, ifnull(consultant_office, 'Unknown') AS office, start_date, leave_date,
           unnest(range(DATE '2022-10-01', DATE '2026-09-02', INTERVAL 1 MONTH)::DATE[] || [DATE '2026-09-12']) AS taken
    FROM visible
    WHERE consultant_key <> -1
),
pack(viewer, report, key_1, key_2, key_3, figure) AS (
    SELECT viewer, 'team_kpis', team, fiscal_year, NULL, sum(net_amount_gbp)
    FROM fact_rows JOIN visible USING (consultant_key)
    WHERE fact IN ('fee', 'target', 'placement') AND fiscal_year = 'FY25/26'
    GROUP BY viewer, team, fiscal_year
    UNION ALL
    SELECT viewer, 'metric_by_industry', level::VARCHAR, industry, sub_sector, n::BIGINT FROM offers
    UNION ALL
    SELECT viewer, 'stage_bottleneck', funnel_stage, NULL, NULL, count(*)
    FROM fact_application_line JOIN visible USING (consultant_key) JOIN dim_stage ON stage_key = status_from_key
    WHERE days_in_previous_stage IS NOT NULL AND event_date_key BETWEEN 20250401 AND 20260331
    GROUP BY viewer, funnel_stage
    UNION ALL
    SELECT viewer, 'fill_rate', '1', discipline, NULL, count(*) FILTER (filled) FROM mature GROUP BY viewer, discipline
    UNION ALL
    SELECT viewer, 'fill_rate', '0', NULL, NULL, count(*) FILTER (filled)
    FROM viewers LEFT JOIN mature USING (viewer)
    GROUP BY viewer
    UNION ALL
    SELECT viewer, 'rebate_audit', placement_ref, NULL, NULL, difference_local
    FROM rebate_audit JOIN fact_placement USING (placement_ref) JOIN visible USING (consultant_key)
    UNION ALL
    SELECT viewer, 'headcount', taken::VARCHAR, office, NULL,
           count(*) FILTER (start_date <= taken AND (leave_date IS NULL OR leave_date > taken))
    FROM readings
    GROUP BY viewer, taken, office
)
SELECT * REPLACE (figure::DECIMAL(28, 2) AS figure)
FROM pack
