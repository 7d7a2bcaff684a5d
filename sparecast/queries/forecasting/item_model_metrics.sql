-- uses: holdout_forecasts
SELECT item_id, model, sum(actual) AS actual_total, sum(forecast)::BIGINT AS forecast_total,
       sum(e)::DOUBLE AS bias, sum(abs(e))::DOUBLE AS abs_error, abs_error / 6 AS mae,
       sum(e * e)::DOUBLE / 6 AS mse, sqrt(mse) AS rmse, 100 * avg(abs(e)::DOUBLE / nullif(actual, 0)) AS mape,
       100 * abs_error / nullif(actual_total, 0) AS wape, 100 * bias / nullif(actual_total, 0) AS bias_pct,
       CASE WHEN actual_total > 0 THEN 'demand' WHEN forecast_total > 0 THEN 'none_over'
            ELSE 'none_exact' END AS demand_case
FROM (SELECT *, (actual - forecast)::DECIMAL(19, 4) AS e FROM holdout_forecasts)
GROUP BY item_id, model
