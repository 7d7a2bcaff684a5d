-- uses: item_revenue
WITH typed AS (
    SELECT item_id, active_months, round(100 * active_months / 24, 2) AS active_pct, est_revenue,
           CASE WHEN active_months >= 6 THEN 'regular_stock' WHEN active_months >= 3 THEN 'occasional_stock'
                WHEN est_revenue >= 1000 THEN 'project_item' ELSE 'special_order' END AS supply_type
    FROM item_revenue
)
SELECT *, supply_type IN ('regular_stock', 'occasional_stock') AS forecast_candidate,
       row_number() OVER (PARTITION BY supply_type ORDER BY est_revenue DESC, item_id) AS place
FROM typed
