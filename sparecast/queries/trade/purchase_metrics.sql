-- uses: purchase_ledger
SELECT item_id,
       coalesce(sum(net_qty), 0)::DOUBLE AS net_qty,
       count(DISTINCT doc_id) FILTER (doc_type = 'purchase_invoice') AS invoices,
       count(DISTINCT doc_id) FILTER (doc_type = 'purchase_credit') AS credit_notes,
       count(DISTINCT (doc_type, doc_id)) AS documents,
       invoices - credit_notes AS net_purchases,
       net_purchases / 24 AS purchases_per_month,
       CASE WHEN net_purchases > 0 THEN 24 / net_purchases END AS months_between_purchases,
       count(DISTINCT partner_id) AS suppliers
FROM purchase_ledger
WHERE doc_date >= DATE '2024-07-18' AND item_id IS NOT NULL
GROUP BY item_id
