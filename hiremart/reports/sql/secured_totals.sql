WITH visible AS (
    SELECT DISTINCT g.email, c.team, c.consultant_key
    FROM access_list g LEFT JOIN dim_consultant c ON c.team = g.team
    WHERE g.email IS NOT NULL
)
SELECT email, count(DISTINCT team) AS teams, count(DISTINCT consultant_key) AS consultants,
       count(cv) AS applications, count(line) AS status_changes, count(placement) AS placements,
       count(document) AS documents,
       sum(net_amount_gbp)::DECIMAL(28, 2) AS income_gbp, sum(planned)::DECIMAL(28, 2) AS target_gbp
FROM visible
LEFT JOIN fact_rows USING (consultant_key)
GROUP BY email
