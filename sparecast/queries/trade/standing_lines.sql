SELECT l.*, d.doc_date, d.created_date, d.partner_id, d.partner_name, d.seller_id,
       CASE WHEN l.doc_type IN ('sales_credit', 'purchase_credit') THEN -l.qty ELSE l.qty END AS net_qty
FROM erp_lines l
JOIN erp_documents d ON d.doc_id = l.doc_id AND d.doc_type = l.doc_type
WHERE d.cancelled = 'N'
