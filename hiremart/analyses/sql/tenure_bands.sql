SELECT consultant_key, (ends - start_date)::INTEGER AS tenure_days,
       CASE WHEN is_manager THEN 'Team Manager'
            WHEN tenure_days < 365 THEN 'Associate Consultant'
            WHEN tenure_days < 1095 THEN 'Consultant'
            WHEN tenure_days < 1825 THEN 'Senior Consultant'
            ELSE 'Principal Consultant'
       END AS grade,
       datediff('month', start_date, ends) + (day(ends) - day(start_date)) / 30 AS tenure_months,
       CASE WHEN tenure_months < 6 THEN 0.3 WHEN tenure_months < 12 THEN 0.7 ELSE 1 END::DOUBLE AS ramp_factor
FROM (SELECT *, least(leave_date, DATE '2026-09-12') AS ends FROM dim_consultant WHERE consultant_key <> -1)
