-- uses: best_model_per_item
WITH ranked AS (
    SELECT *, coalesce(wape, if(forecast_total = 0, 0, NULL)) AS finite_wape FROM best_model_per_item
), middles AS (
    SELECT model, (sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) / 2 AS median_wape
    FROM (SELECT model, list(finite_wape ORDER BY finite_wape NULLS LAST) AS sorted FROM ranked GROUP BY model)
)
SELECT model, count(*) AS items, 100 * count(*) / (SELECT count(*) FROM ranked) AS pct,
       count(*) - count(finite_wape) AS infinite_items, avg(finite_wape) AS mean_wape, median_wape,
       avg(abs_error / 6) AS mean_mae, avg(rmse) AS mean_rmse, sum(actual_total) AS actual_total,
       sum(forecast_total)::BIGINT AS forecast_total, sum(abs_error) AS abs_error
FROM ranked JOIN middles USING (model)
GROUP BY model, median_wape
