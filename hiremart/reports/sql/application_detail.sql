SELECT * EXCLUDE (region, application),
       sum(application.reached_interview)::BIGINT AS reached_interview,
       sum(application.reached_offer)::BIGINT AS reached_offer,
       sum(application.is_placed)::BIGINT AS placed,
       sum(application.is_exited)::BIGINT AS did_not_progress,
       sum(application.is_open)::BIGINT AS still_open,
       avg(application.days_to_interview) AS avg_days_to_interview,
       avg(application.days_to_offer) AS avg_days_to_offer,
       avg(application.days_to_placed) AS avg_days_to_placed
FROM labelled_applications
GROUP BY ALL
