-- uses: deliveries
SELECT item_id, count(DISTINCT receipt_id) AS receipts, avg(days) AS lead_days,
       min(days) AS min_days, max(days) AS max_days, max(receipt_date) AS last_receipt_date
FROM deliveries
GROUP BY item_id
