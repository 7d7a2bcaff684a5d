-- uses: planned_items, last_24_months
WITH totals AS (
    SELECT item_id, sum(qty) AS units, count(*) FILTER (qty > 0)::INT AS active_months,
           sum(qty) * coalesce(any_value(last_purchase_price), 0) AS revenue
    FROM planned_items JOIN articles USING (item_id) JOIN last_24_months USING (item_id)
    GROUP BY item_id
)
SELECT item_id, units::DOUBLE AS qty_24m, active_months, round_even(revenue::DOUBLE, 0) AS est_revenue FROM totals
