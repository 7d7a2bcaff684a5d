-- uses: planned_items, reorder_points, purchase_decisions
WITH risks AS (
    SELECT item_id, brand, avg_monthly * price AS monthly_value,
           if(reorder_point > available + 1e-9, (reorder_point - available) * price, 0) AS immediate_risk,
           if(months_to_reorder > 1e-9 AND months_to_reorder <= 3 + 1e-9, monthly_value * (4 - months_to_reorder), 0)
               AS upcoming_risk,
           immediate_risk + upcoming_risk AS score,
           if(decision IN ('urgent_no_stock', 'urgent_minimum', 'evaluate'), monthly_value, 0) AS value_in_review
    FROM planned_items
    JOIN reorder_points USING (item_id)
    JOIN purchase_decisions USING (item_id)
    JOIN (SELECT item_id, 1.35 * coalesce(last_purchase_price, 0)::DOUBLE AS price FROM articles) USING (item_id)
)
SELECT *, row_number() OVER (ORDER BY round(score, 4) DESC, item_id) AS place FROM risks
