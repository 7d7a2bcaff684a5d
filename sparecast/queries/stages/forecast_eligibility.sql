-- uses: inventory_coverage, last_24_months
WITH activity AS (
    SELECT item_id, count(*) FILTER (qty > 0)::INT AS active_months,
           sum(qty) FILTER (t >= 18)::DOUBLE / 6 AS recent_mean
    FROM last_24_months
    GROUP BY item_id
), reasons AS (
    SELECT *,
           CASE WHEN units_24m = 0 THEN 'no_sales' WHEN active_months < 6 THEN 'few_months'
                WHEN units_24m < 12 THEN 'low_mean' WHEN on_hand > units_24m / 2 THEN 'excess_coverage'
                ELSE 'eligible' END AS reason
    FROM inventory_coverage JOIN activity USING (item_id)
)
SELECT item_id, units_24m, active_months, recent_mean, if(units_24m > 0, recent_mean / avg_monthly, 0) AS recent_ratio,
       reason = 'eligible' AS eligible, reason
FROM reasons
