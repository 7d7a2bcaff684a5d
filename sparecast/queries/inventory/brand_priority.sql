-- uses: item_risk_ranking, purchase_decisions
SELECT brand, count(*) AS items,
       count(*) FILTER (decision IN ('urgent_no_stock', 'urgent_minimum')) AS urgent_items,
       count(*) FILTER (decision = 'evaluate') AS evaluate_items,
       sum(monthly_value) AS monthly_value, sum(value_in_review) AS value_in_review,
       sum(immediate_risk) AS immediate_risk, sum(upcoming_risk) AS upcoming_risk, sum(score) AS score,
       CASE WHEN sum(score) >= 10000 THEN 'high' WHEN sum(score) >= 5000 THEN 'medium'
            WHEN sum(score) > 1000 THEN 'low' ELSE 'none' END AS priority
FROM item_risk_ranking JOIN purchase_decisions USING (item_id)
GROUP BY brand
