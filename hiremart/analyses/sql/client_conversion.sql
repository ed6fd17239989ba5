SELECT client_key, client_name, count(*) AS cvs_sent, sum(reached_interview)::BIGINT AS interviews,
       sum(reached_offer)::BIGINT AS offers, offers / nullif(interviews, 0) AS interview_to_offer,
       sum(offers) OVER () / nullif(sum(interviews) OVER (), 0) AS firm_interview_to_offer
FROM fact_application
LEFT JOIN dim_client USING (client_key)
GROUP BY client_key, client_name
