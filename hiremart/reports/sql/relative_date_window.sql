WITH spans(window_name, first_day, last_day) AS (
    VALUES ('last_7_days', DATE '2026-09-06', DATE '2026-09-12'),
           ('last_30_days', DATE '2026-08-14', DATE '2026-09-12'),
           ('last_365_days', DATE '2025-09-13', DATE '2026-09-12'),
           ('month_to_date', DATE '2026-09-01', DATE '2026-09-12'),
           ('fiscal_year_to_date', DATE '2026-04-01', DATE '2026-09-12'),
           ('previous_month', DATE '2026-08-01', DATE '2026-08-31')
)
SELECT window_name, first_day, last_day, sum(cv)::BIGINT AS cvs_sent, avg(reached_interview) AS cv_to_interview,
       sum(placement)::BIGINT AS placements,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(planned)::DECIMAL(28, 2) AS target_gbp,
       sum(net_amount_gbp) / nullif(sum(planned), 0) AS income_vs_target
FROM spans
LEFT JOIN fact_rows ON day BETWEEN first_day AND last_day
GROUP BY window_name, first_day, last_day
