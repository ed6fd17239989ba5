SELECT fiscal_year, count(*) AS cvs_sent, sum(reached_interview)::BIGINT AS interviews,
       sum(reached_offer)::BIGINT AS offers, sum(is_placed)::BIGINT AS placed,
       interviews / cvs_sent AS cv_to_interview, offers / nullif(interviews, 0) AS interview_to_offer,
       placed / nullif(offers, 0) AS offer_to_placed
FROM fact_application
JOIN fiscal_days ON day_key = submitted_date_key
GROUP BY fiscal_year
