-- uses: croston_forecast, croston_optimized_forecast, imapa_forecast, tsb_forecast, series_summary
WITH rates AS (
    SELECT item_id, 'croston' AS model, croston AS rate FROM croston_forecast
    UNION ALL SELECT item_id, 'croston_sba', croston_sba FROM croston_forecast
    UNION ALL SELECT item_id, 'croston_optimized', forecast FROM croston_optimized_forecast
    UNION ALL SELECT item_id, 'imapa', forecast FROM imapa_forecast
    UNION ALL SELECT item_id, 'tsb', forecast FROM tsb_forecast
    UNION ALL SELECT item_id, 'dummy_mean_24', last_24_mean FROM series_summary
)
SELECT item_id, month, model, y AS actual, ceil(round(rate, 9))::BIGINT AS forecast
FROM rates JOIN clipped_panel USING (item_id)
WHERE t >= 25
