-- uses: item_model_metrics, forecast_stock_impact
-- Plain SQL cannot fit clusters, so this takes them as a table item_clusters (item_id, cluster).
WITH errors AS (
    SELECT cluster, model, 100 * avg(abs(actual - forecast)) / nullif(avg(actual), 0) AS wape,
           avg(abs(actual - forecast)) AS mae, sqrt(avg((actual - forecast) ** 2)) AS rmse, avg(actual - forecast) AS bias
    FROM holdout_forecasts JOIN item_clusters USING (item_id)
    GROUP BY ALL
), effects AS (
    SELECT cluster, model, count(*) AS items, avg(CASE WHEN mae = 0 THEN 0 ELSE abs(bias / mae) END) AS tracking_signal,
           avg(stockout_months) / 6 AS stockout_risk, sum(excess_units) AS excess_units
    FROM item_model_metrics JOIN forecast_stock_impact USING (item_id, model) JOIN item_clusters USING (item_id)
    GROUP BY ALL
), ranked AS (
    SELECT cluster, model, items, wape, mae, rmse, bias, tracking_signal, stockout_risk, excess_units,
           rank() OVER (PARTITION BY cluster ORDER BY round(wape, 6))::INT AS wape_rank,
           rank() OVER (PARTITION BY cluster ORDER BY round(mae, 6))::INT AS mae_rank,
           rank() OVER (PARTITION BY cluster ORDER BY round(rmse, 6))::INT AS rmse_rank,
           rank() OVER (PARTITION BY cluster ORDER BY round(abs(bias), 6))::INT AS bias_rank,
           rank() OVER (PARTITION BY cluster ORDER BY round(tracking_signal, 6))::INT AS tracking_signal_rank,
           rank() OVER (PARTITION BY cluster ORDER BY round(stockout_risk, 6))::INT AS stockout_risk_rank,
           rank() OVER (PARTITION BY cluster ORDER BY round(excess_units, 6))::INT AS excess_units_rank,
           wape_rank + mae_rank + rmse_rank + bias_rank + tracking_signal_rank + stockout_risk_rank
               + excess_units_rank AS rank_sum
    FROM errors JOIN effects USING (cluster, model)
)
SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY rank_sum, mae_rank, model) = 1 AS is_best FROM ranked
