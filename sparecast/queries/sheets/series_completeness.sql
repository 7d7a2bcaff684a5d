-- uses: demand_sheet_import
SELECT item_id, list(total ORDER BY month) AS series, count(total)::INT AS months_present,
       count(*) FILTER (total > 0)::INT AS positive_months, coalesce(sum(total), 0) AS total_qty,
       count(total) < count(*) AS incomplete
FROM (SELECT item_id, month, sum(qty) FILTER (readable) AS total FROM demand_sheet_import GROUP BY item_id, month)
GROUP BY item_id
