-- uses: sales_ledger
SELECT item_id, last_day(doc_date) AS month, coalesce(sum(net_qty), 0)::DOUBLE AS qty, count(*) AS line_count
FROM sales_ledger
WHERE item_id IS NOT NULL
GROUP BY ALL
