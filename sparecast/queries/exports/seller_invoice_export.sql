SELECT doc_id, doc_num, doc_date, partner_id, partner_name, seller_name, total, tax, currency, remarks
FROM erp_documents JOIN sellers USING (seller_id)
WHERE doc_type = 'sales_invoice' AND cancelled = 'N' AND doc_date >= DATE '2026-06-01'
  AND contains(upper(seller_name), 'ORVANELQ')
