SELECT sum(cv)::BIGINT AS cvs_sent, sum(f.reached_interview)::BIGINT AS reached_interview,
       sum(f.reached_offer)::BIGINT AS reached_offer, sum(is_placed)::BIGINT AS placed,
       sum(is_exited)::BIGINT AS did_not_progress, sum(is_open)::BIGINT AS still_open,
       avg(f.reached_interview) AS cv_to_interview, avg(days_to_interview) AS avg_days_to_interview,
       avg(days_to_offer) AS avg_days_to_offer, avg(days_to_placed) AS avg_days_to_placed,
       avg(days_in_previous_stage) AS avg_days_in_stage, sum(placement)::BIGINT AS placements,
       avg(days_to_fill) AS avg_days_to_fill, avg(is_fall_off) AS fall_off_rate,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(planned)::DECIMAL(28, 2) AS target_gbp,
       sum(net_amount_gbp) / nullif(sum(planned), 0) AS income_vs_target
FROM fact_rows f
