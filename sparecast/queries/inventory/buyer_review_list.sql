-- uses: item_risk_ranking, reorder_points, purchase_decisions
SELECT item_id, description, brand, available, reorder_point, months_to_reorder, avg_monthly, monthly_value,
       reorder_point - available AS deficit, immediate_risk, upcoming_risk, score, decision, order_qty, place
FROM item_risk_ranking
JOIN reorder_points USING (item_id)
JOIN purchase_decisions USING (item_id)
JOIN articles USING (item_id)
