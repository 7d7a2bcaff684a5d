-- uses: standing_lines
SELECT r.doc_id AS receipt_id, r.line_no, o.doc_id AS order_id, o.item_id, r.doc_date AS receipt_date,
       (r.doc_date - o.created_date)::INT AS days
FROM standing_lines r
JOIN standing_lines o ON o.doc_type = 'purchase_order' AND o.doc_id = r.base_doc_id AND o.line_no = r.base_line_no
WHERE r.doc_type = 'goods_receipt' AND r.base_type = 22
  AND r.doc_date BETWEEN DATE '2024-07-18' AND DATE '2026-07-18'
  AND r.doc_date >= o.created_date AND o.item_id IS NOT NULL
