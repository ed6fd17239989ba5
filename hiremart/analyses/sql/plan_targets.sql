WITH months AS (
    SELECT consultant_key, start_date, is_manager,
           unnest(generate_series(date_trunc('month', greatest(start_date, DATE '2023-04-01')),
                                  least(leave_date, DATE '2026-09-12'), INTERVAL 1 MONTH))::DATE AS month_start,
    FROM dim_consultant
    WHERE consultant_key <> -1
), tenures AS (
    SELECT *, 30 * datediff('month', start_date, month_start) + 15 - day(start_date) AS thirtieths FROM months
)
SELECT consultant_key, month_start,
       CASE WHEN thirtieths < 9 * 30 THEN 0.3 WHEN thirtieths < 15 * 30 THEN 0.7 ELSE 1 END::DOUBLE AS ramp_factor,
       (50 * round_even(
           ramp_factor * 10 * 1.02 * if(is_manager, 0.7, 1) * 70000 * 0.194 * 0.94
           * 1.05 ** (datediff('month', DATE '2023-04-01', month_start) // 12)
           * [1.25, 1.15, 1.10, 1, 1, 1.05, 0.95, 0.75, 1.20, 1.10, 1, 0.70][month(month_start)] / 12.25 / 50, 0
       ))::DECIMAL(18, 2) AS target_gbp
FROM tenures
