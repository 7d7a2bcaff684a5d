-- uses: active_articles, item_prices
SELECT item_id, warehouse, description, group_name, uom, brand, last_purchase_date, last_purchase_price, min_order_qty,
       avg_cost, on_hand, committed_qty, on_order, min_stock, max_stock, price_11, price_12, price_13, price_14
FROM active_articles
JOIN warehouse_stock USING (item_id)
LEFT JOIN article_groups USING (group_id)
LEFT JOIN item_prices USING (item_id)
WHERE warehouse IN ('11', '14') AND on_hand > 0 AND contains(upper(brand), 'QUELVORA')
