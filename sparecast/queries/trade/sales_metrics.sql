-- uses: recent_sales
SELECT item_id,
       coalesce(sum(net_qty), 0)::DOUBLE AS units_24m,
       units_24m / 2 AS annual_units,
       count(DISTINCT doc_id) FILTER (doc_type = 'sales_invoice') AS invoices,
       count(DISTINCT doc_id) FILTER (doc_type = 'sales_credit') AS credit_notes,
       count(DISTINCT (doc_type, doc_id)) AS documents,
       invoices - credit_notes AS net_invoices,
       net_invoices / 24 AS sales_per_month,
       count(DISTINCT partner_id) AS customers
FROM recent_sales
GROUP BY item_id
