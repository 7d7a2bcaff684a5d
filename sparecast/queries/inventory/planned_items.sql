-- uses: active_articles, tidy_brand_params
SELECT item_id, brand, max(warehouse) AS warehouse, sum(on_hand)::DOUBLE AS on_hand,
       coalesce(sum(committed_qty), 0)::DOUBLE AS committed_qty, coalesce(sum(on_order), 0)::DOUBLE AS on_order,
       max(avg_cost)::DOUBLE AS avg_cost, max(min_stock)::DOUBLE AS min_stock, max(max_stock)::DOUBLE AS max_stock
FROM active_articles a JOIN warehouse_stock s USING (item_id)
WHERE s.warehouse IN ('11', '14') AND s.on_hand > 0
  AND EXISTS (SELECT 1 FROM tidy_brand_params p WHERE p.stocked AND contains(upper(a.brand), p.name))
GROUP BY item_id, brand
