-- uses: sales_ledger
SELECT * FROM sales_ledger WHERE doc_date >= DATE '2024-07-18' AND item_id IS NOT NULL
