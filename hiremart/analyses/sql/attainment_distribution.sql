WITH years AS (
    SELECT consultant_key, d.fiscal_year_number AS year, ifnull(sum(net_amount_gbp), 0) AS earned, sum(planned) AS aimed
    FROM fact_rows f
    JOIN fiscal_days d ON d.day_key = ifnull(original_invoice_date_key, f.day_key)
    WHERE consultant_key <> -1 AND d.fiscal_year_number IN (2023, 2024, 2025)
    GROUP BY 1, 2
    HAVING aimed > 20000
), members AS (
    SELECT 'all' AS population, earned, aimed FROM years
    UNION ALL
    SELECT 'settled', earned, aimed
    FROM years JOIN dim_consultant USING (consultant_key)
    WHERE start_date + 450 <= make_date(year, 4, 1) AND (leave_date IS NULL OR leave_date > make_date(year + 1, 3, 31))
), spreads AS (
    SELECT population, count(aimed) AS n, list_sort(list(earned / aimed)) AS sorted,
           avg((earned * 100 BETWEEN aimed * 85 AND aimed * 110)::INTEGER) AS share_on_target
    FROM (VALUES ('all'), ('settled')) AS populations(population)
    LEFT JOIN members USING (population)
    GROUP BY population
)
SELECT population, n AS consultant_years, sorted[1 + (n - 1) // 10] AS p10, sorted[1 + (n - 1) // 2] AS median,
       sorted[1 + 9 * (n - 1) // 10] AS p90, share_on_target
FROM spreads
