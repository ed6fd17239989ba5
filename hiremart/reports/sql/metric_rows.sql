-- One row per application and funnel metric.
SELECT *,
       unnest(['CVs Sent', 'Reached Interview', 'Reached Offer', 'Placed', 'Did Not Progress', 'Open']) AS metric,
       unnest([0, 1, 2, 3, 4, 5]) AS metric_order,
       unnest([1, reached_interview, reached_offer, is_placed, is_exited, is_open]) AS hit
FROM fact_application
