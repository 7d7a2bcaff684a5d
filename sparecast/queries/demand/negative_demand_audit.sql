-- uses: demand_panel
SELECT coalesce(strftime(month, '%Y-%m'), 'all') AS period,
       count(*) FILTER (qty < 0) AS negative_rows,
       count(DISTINCT item_id) FILTER (qty < 0) AS items,
       sum(least(qty, 0))::DOUBLE AS negative_qty
FROM demand_panel
GROUP BY ROLLUP (month)
