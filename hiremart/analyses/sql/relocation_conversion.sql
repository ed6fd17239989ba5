SELECT ifnull(discipline IN ('Marine Engineering', 'Rail Signalling')
              OR owning_office IN ('Zürnhalden', 'Port Callowen', 'Kaishun Bay', 'Temasara'), false) AS hard_to_fill,
       can_relocate, count(*) AS interviews, sum(reached_offer)::BIGINT AS offers,
       avg(reached_offer) AS interview_to_offer
FROM fact_application
LEFT JOIN crm_joborder USING (joborder_id)
WHERE reached_interview = 1
GROUP BY ALL
