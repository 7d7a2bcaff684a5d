-- uses: candidate_features
SELECT item_id, feature, value,
       list_position([
           'units_24m', 'avg_monthly', 'net_invoices', 'customers', 'active_months', 'active_pct', 'recent_mean',
           'recent_ratio', 'std_qty', 'cv', 'max_qty', 'median_qty', 'iqr', 'peak_months', 'max_to_mean',
           'concentration', 'zero_pct', 'mean_when_active', 'adi', 'longest_zero_run', 'months_since_sale',
           'trend_slope', 'seasonal_corr', 'active_cv'
       ], feature) AS place
FROM (
    UNPIVOT (SELECT item_id, COLUMNS(* EXCLUDE (item_id, brand))::DOUBLE FROM candidate_features)
    ON COLUMNS(* EXCLUDE item_id) INTO NAME feature VALUE value
)
