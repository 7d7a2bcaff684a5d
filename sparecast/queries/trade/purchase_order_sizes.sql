-- uses: standing_lines
SELECT item_id,
       count(DISTINCT doc_id) AS order_count,
       coalesce(sum(qty), 0)::DOUBLE AS ordered_qty,
       ordered_qty / order_count AS mean_order_qty
FROM standing_lines
WHERE doc_type = 'purchase_order' AND doc_date BETWEEN DATE '2024-07-18' AND DATE '2026-07-18' AND item_id IS NOT NULL
GROUP BY item_id
