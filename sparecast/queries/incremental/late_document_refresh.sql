-- uses: standing_lines
SELECT item_id, last_day(doc_date) AS month,
       sum(coalesce(net_qty, 0)) FILTER (NOT late)::DOUBLE AS first_qty,
       sum(coalesce(net_qty, 0))::DOUBLE AS qty,
       bool_or(late) AND bool_or(NOT late) AS revised
FROM (SELECT *, coalesce(created_date > DATE '2026-05-31', false) AS late FROM standing_lines)
WHERE doc_type IN ('sales_invoice', 'sales_credit') AND item_id IS NOT NULL
  AND doc_date BETWEEN DATE '2024-01-01' AND DATE '2026-07-18'
GROUP BY ALL
