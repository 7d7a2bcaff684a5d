-- uses: fixed_baselines, rolling_baselines
SELECT 'fixed' AS family, item_id, model, actual_total, forecast_total, error FROM fixed_baselines
UNION ALL
SELECT 'rolling', item_id, model, sum(actual), sum(forecast), sum(actual) - sum(forecast)
FROM rolling_baselines
GROUP BY item_id, model
