WITH RECURSIVE climbs(member, boss, path) AS (
    SELECT user_id, user_id, [user_id] FROM crm_user
    UNION ALL
    SELECT member, manager_user_id, list_append(path, manager_user_id)
    FROM climbs JOIN crm_user ON user_id = boss
    WHERE NOT list_contains(path, manager_user_id)
), earned AS (
    SELECT consultant_key AS member, sum(net_amount_gbp) AS amount FROM fact_fee_transaction GROUP BY 1
)
SELECT boss AS consultant_key, count(*) AS line_size, (max(len(path)) - 1)::INTEGER AS line_depth,
       ifnull(sum(amount) FILTER (member = boss), 0)::DECIMAL(28, 2) AS own_income_gbp,
       ifnull(sum(amount), 0)::DECIMAL(28, 2) AS line_income_gbp
FROM climbs
LEFT JOIN earned USING (member)
WHERE boss IN (SELECT user_id FROM crm_user)
GROUP BY boss
