-- uses: clipped_panel
WITH totals AS (
    SELECT item_id, if(span = 1, 'naive', 'mean_' || span) AS model, sum(y) FILTER (t >= 25) AS actual_total,
           6 * avg(y) FILTER (t BETWEEN 25 - span AND 24) AS forecast_total
    FROM (SELECT *, unnest([1, 3, 6, 12, 24]) AS span FROM clipped_panel)
    GROUP BY item_id, span
)
SELECT *, if(abs(actual_total - forecast_total) < 1e-9, 0, actual_total - forecast_total) AS error,
       CASE WHEN error > 0 THEN 'under' WHEN error < 0 THEN 'over' ELSE 'exact' END AS direction
FROM totals
