-- uses: lag_features
SELECT item_id, month, unnest(['naive', 'mean_3', 'mean_6', 'mean_12', 'mean_24']) AS model, qty AS actual,
       unnest([lag_1, mean_3, mean_6, mean_12, mean_24]) AS forecast
FROM lag_features
WHERE is_test
