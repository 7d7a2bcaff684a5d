-- uses: baseline_totals
SELECT family,
       (row_number() OVER (PARTITION BY family ORDER BY abs(round(error, 6)) DESC, item_id, model))::INT AS place,
       item_id, model, actual_total, forecast_total, error,
       CASE WHEN round(error, 6) > 0 THEN 'under' WHEN round(error, 6) < 0 THEN 'over' ELSE 'exact' END AS direction
FROM baseline_totals
QUALIFY place <= 30
