-- uses: planned_items, reorder_points, brand_coverage_targets
SELECT item_id,
       if(avg_monthly = 0, 0, t.target_months) AS target_months,
       avg_monthly * (t.target_months + 0.5) AS target_stock,
       if(available <= reorder_point + 1e-9, greatest(target_stock - available, 0), 0) AS order_qty,
       CASE WHEN avg_monthly > 0 THEN (available - reorder_point) / avg_monthly END AS months_to_reorder,
       CASE WHEN avg_monthly = 0 THEN 'no_sales'
            WHEN available <= 1e-9 THEN 'urgent_no_stock'
            WHEN available <= reorder_point + 1e-9 THEN 'urgent_minimum'
            WHEN months_to_reorder <= 2 + 1e-9 THEN 'evaluate'
            WHEN avg_monthly > 0 AND on_hand > target_stock + 1e-9 THEN 'overstock'
            ELSE 'not_yet' END AS decision
FROM planned_items JOIN reorder_points USING (item_id) JOIN brand_coverage_targets t USING (brand)
