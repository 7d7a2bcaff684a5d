-- uses: sales_ledger
WITH months AS (
    SELECT t::INT AS t, last_day(DATE '2024-01-01' + to_months(t::INT)) AS month FROM range(31) AS r(t)
), sold AS (
    SELECT item_id, last_day(doc_date) AS month, sum(net_qty) AS qty FROM sales_ledger GROUP BY ALL
)
SELECT item_id, t, month, coalesce(qty, 0) AS qty
FROM (SELECT item_id, unnest(range(31))::INT AS t FROM articles)
JOIN months USING (t)
LEFT JOIN sold USING (item_id, month)
