-- uses: deliveries
SELECT r.doc_id AS receipt_id, r.line_no, r.doc_date AS receipt_date,
       r.base_doc_id AS order_id, r.base_line_no AS order_line_no,
       CASE WHEN o.doc_id IS NULL THEN 'line_missing' WHEN h.doc_id IS NULL THEN 'order_missing'
            WHEN h.cancelled <> 'N' THEN 'order_cancelled' WHEN o.item_id IS NULL THEN 'no_item'
            WHEN h.created_date IS NULL THEN 'order_undated' ELSE 'before_order' END AS reason
FROM standing_lines r
ANTI JOIN deliveries d ON d.receipt_id = r.doc_id AND d.line_no = r.line_no
LEFT JOIN erp_lines o ON o.doc_type = 'purchase_order' AND o.doc_id = r.base_doc_id AND o.line_no = r.base_line_no
LEFT JOIN erp_documents h ON h.doc_type = 'purchase_order' AND h.doc_id = r.base_doc_id
WHERE r.doc_type = 'goods_receipt' AND r.base_type = 22 AND r.base_doc_id IS NOT NULL AND r.base_line_no IS NOT NULL
  AND r.doc_date BETWEEN DATE '2024-07-18' AND DATE '2026-07-18'
