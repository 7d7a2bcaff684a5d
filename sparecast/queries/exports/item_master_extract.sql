-- uses: reorder_points, item_prices, purchase_metrics, purchase_order_sizes, top_sellers, top_customers, annual_demand
WITH main_sellers AS (
    SELECT item_id, list(label ORDER BY place) AS seller, list(share ORDER BY place) AS share
    FROM top_sellers GROUP BY item_id
), main_customers AS (
    SELECT item_id, list(label ORDER BY place) AS buyer FROM top_customers GROUP BY item_id
), years AS (
    SELECT item_id, list(qty ORDER BY year) AS yearly FROM annual_demand GROUP BY item_id
)
SELECT item_id, description, group_name, brand, last_purchase_price::DOUBLE AS last_purchase_price, on_hand,
       price_11::DOUBLE AS price_11, price_12::DOUBLE AS price_12,
       price_13::DOUBLE AS price_13, price_14::DOUBLE AS price_14,
       coalesce(units_24m, 0) AS units_24m, coalesce(net_invoices, 0) AS net_invoices,
       coalesce(customers, 0) AS customers, coalesce(net_purchases, 0) AS net_purchases,
       coalesce(suppliers, 0) AS suppliers, months_between_purchases, coalesce(receipts, 0) AS receipts, lead_days,
       coalesce(mean_order_qty, 0) AS mean_order_qty,
       seller[1] AS seller_1, coalesce(share[1], 0) AS seller_1_share,
       seller[2] AS seller_2, coalesce(share[2], 0) AS seller_2_share,
       buyer[1] AS customer_1, buyer[2] AS customer_2, buyer[3] AS customer_3, buyer[4] AS customer_4,
       buyer[5] AS customer_5, yearly[1] AS qty_2024, yearly[2] AS qty_2025, yearly[3] AS qty_2026
FROM planned_items
JOIN articles USING (item_id)
LEFT JOIN article_groups USING (group_id)
LEFT JOIN item_prices USING (item_id)
LEFT JOIN sales_metrics USING (item_id)
LEFT JOIN purchase_metrics USING (item_id)
LEFT JOIN lead_times USING (item_id)
LEFT JOIN purchase_order_sizes USING (item_id)
LEFT JOIN main_sellers USING (item_id)
LEFT JOIN main_customers USING (item_id)
JOIN years USING (item_id)
