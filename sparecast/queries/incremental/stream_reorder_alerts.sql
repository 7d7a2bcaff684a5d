-- uses: purchase_decisions
SELECT item_id, brand, available, reorder_point, order_qty, decision
FROM planned_items JOIN reorder_points USING (item_id) JOIN purchase_decisions USING (item_id)
WHERE decision IN ('urgent_no_stock', 'urgent_minimum')
