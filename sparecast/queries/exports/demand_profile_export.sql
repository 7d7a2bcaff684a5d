-- uses: clustering_input, forecast_eligibility, last_24_months
WITH sums AS (
    SELECT item_id, sum(qty)::DOUBLE AS total, list_sum(max(qty, 3))::DOUBLE AS top_3,
           sum(qty) FILTER (t >= 21)::DOUBLE AS last_3, sum(qty) FILTER (t >= 18)::DOUBLE AS last_6,
           sum(qty) FILTER (t BETWEEN 12 AND 17)::DOUBLE AS previous_6
    FROM last_24_months
    GROUP BY item_id
), seasons AS (
    SELECT item_id, first(month_no ORDER BY both_years DESC, month_no) AS peak_month_no,
           (max(both_years) - min(both_years)) / 2 AS seasonal_range
    FROM (SELECT item_id, (t + 7) % 12 + 1 AS month_no, sum(qty) AS both_years FROM last_24_months GROUP BY ALL)
    GROUP BY item_id
)
SELECT item_id, description, group_name, category, subcategory, item_type, clustering_input.brand, uom, eligible, reason,
       clustering_input.* EXCLUDE (item_id, brand), last_3, last_6, previous_6,
       if(previous_6 > 0, 100 * (last_6 - previous_6) / previous_6, NULL) AS growth_pct,
       if(total > 0, last_6 / total, NULL) AS recent_share, if(total > 0, top_3 / total, NULL) AS top_3_share,
       peak_month_no, if(total > 0, 24 * seasonal_range / total, NULL) AS seasonality_index
FROM clustering_input
JOIN forecast_eligibility USING (item_id)
JOIN sums USING (item_id)
JOIN seasons USING (item_id)
JOIN articles USING (item_id)
LEFT JOIN article_groups USING (group_id)
