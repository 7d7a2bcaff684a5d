-- uses: lifecycle_assignment, abc_classes, supply_types, inventory_coverage, item_risk_ranking
SELECT item_id, brand, lifecycle_months, abc_classes.est_revenue, abc_class, supply_type, coverage, coverage_class,
       available, reorder_point, needs_review, order_qty, months_to_reorder, decision, score,
       NULL::VARCHAR AS reviewed_by
FROM item_risk_ranking
JOIN lifecycle_assignment USING (item_id)
JOIN abc_classes USING (item_id)
JOIN supply_types USING (item_id)
JOIN inventory_coverage USING (item_id)
JOIN reorder_points USING (item_id)
JOIN purchase_decisions USING (item_id)
JOIN brand_coverage_targets USING (brand)
