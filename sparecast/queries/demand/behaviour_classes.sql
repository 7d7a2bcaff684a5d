-- uses: demand_size_features, demand_gap_features, demand_trend_features
WITH features AS (
    SELECT item_id, active_months, longest_zero_run, months_since_sale, round(seasonal_corr, 9) AS r,
           round(cv, 9) AS cv, round(active_cv, 9) AS active_cv, round(concentration, 9) AS concentration,
           round(trend_slope, 9) AS slope
    FROM demand_size_features JOIN demand_gap_features USING (item_id) JOIN demand_trend_features USING (item_id)
)
SELECT item_id,
       CASE WHEN active_months >= 18 THEN 'high' WHEN active_months >= 12 THEN 'medium'
            WHEN active_months >= 6 THEN 'low' WHEN active_months >= 3 THEN 'sporadic'
            ELSE 'very_low' END AS frequency_class,
       CASE WHEN r >= 0.7 THEN 'strong' WHEN r >= 0.4 THEN 'moderate' WHEN r >= 0.2 THEN 'weak'
            ELSE 'none' END AS seasonality_class,
       CASE WHEN longest_zero_run <= 2 THEN 'low' WHEN longest_zero_run <= 5 THEN 'moderate'
            WHEN longest_zero_run <= 11 THEN 'high' ELSE 'critical' END AS intermittency_class,
       CASE WHEN months_since_sale <= 1 THEN 'very_recent' WHEN months_since_sale <= 3 THEN 'recent'
            WHEN months_since_sale <= 6 THEN 'moderately_recent' WHEN months_since_sale <= 12 THEN 'old'
            ELSE 'very_old' END AS recency_class,
       CASE WHEN cv <= 0.5 THEN 'low' WHEN cv <= 1 THEN 'moderate' WHEN cv <= 2 THEN 'high'
            ELSE 'extreme' END AS variability_class,
       CASE WHEN active_cv <= 0.5 THEN 'low' WHEN active_cv <= 1 THEN 'moderate' WHEN active_cv <= 2 THEN 'high'
            ELSE 'extreme' END AS active_variability_class,
       CASE WHEN concentration <= 1.5 THEN 'low' WHEN concentration <= 3 THEN 'moderate'
            ELSE 'high' END AS concentration_class,
       CASE WHEN slope > 0.1 THEN 'rising' WHEN slope < -0.1 THEN 'falling' ELSE 'stable' END AS trend_class
FROM features
