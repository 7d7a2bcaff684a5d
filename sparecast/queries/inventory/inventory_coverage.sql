-- uses: planned_items, sales_metrics
SELECT item_id, on_hand, coalesce(s.units_24m, 0) AS units_24m, coalesce(s.units_24m, 0) / 24 AS avg_monthly,
       CASE WHEN avg_monthly > 0 THEN on_hand / avg_monthly END AS coverage,
       CASE WHEN avg_monthly > 0 THEN 'normal' WHEN avg_monthly < 0 THEN ''
            WHEN last_purchase_date >= DATE '2025-07-18' THEN 'infinite_new' ELSE 'infinite' END AS coverage_class
FROM planned_items JOIN articles USING (item_id) LEFT JOIN sales_metrics s USING (item_id)
