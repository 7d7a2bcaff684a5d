-- uses: planned_items, sales_metrics, lead_times
SELECT item_id, round(on_hand - committed_qty + on_order, 4) AS available, coalesce(units_24m, 0) / 24 AS avg_monthly,
       coalesce(l.lead_days, 0) AS lead_days, 0.5 * avg_monthly AS safety_stock,
       avg_monthly * coalesce(l.lead_days, 0) / 30 AS lead_stock, lead_stock + safety_stock AS reorder_point
FROM planned_items LEFT JOIN sales_metrics USING (item_id) LEFT JOIN lead_times l USING (item_id)
