-- uses: standing_lines
SELECT doc_type, doc_id, line_no, item_id, doc_date, partner_id, partner_name, seller_id, seller_name, net_qty
FROM standing_lines
LEFT JOIN sellers USING (seller_id)
WHERE doc_type IN ('sales_invoice', 'sales_credit') AND doc_date BETWEEN DATE '2024-01-01' AND DATE '2026-07-18'
