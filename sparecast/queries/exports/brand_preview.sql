-- uses: planned_items
SELECT brand, (row_number() OVER (PARTITION BY brand ORDER BY item_id))::INT AS place, item_id, description, on_hand
FROM planned_items JOIN articles USING (item_id)
QUALIFY place <= 10
