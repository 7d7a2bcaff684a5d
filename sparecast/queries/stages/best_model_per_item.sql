-- uses: item_model_metrics, forecast_eligibility
SELECT item_id, model, actual_total, forecast_total, abs_error, rmse, wape
FROM item_model_metrics JOIN forecast_eligibility USING (item_id)
WHERE eligible
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY abs_error, rmse, forecast_total, model) = 1
