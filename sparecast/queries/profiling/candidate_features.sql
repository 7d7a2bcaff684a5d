-- uses: forecast_eligibility, demand_size_features, demand_gap_features, demand_trend_features
SELECT item_id, brand, e.units_24m, e.units_24m / 24 AS avg_monthly, net_invoices, customers, e.active_months,
       round(100 * e.active_months / 24, 2) AS active_pct, recent_mean, recent_ratio, std_qty, cv, max_qty, median_qty,
       iqr, peak_months, max_to_mean, concentration, zero_pct, mean_when_active, adi, longest_zero_run,
       months_since_sale, trend_slope, seasonal_corr, active_cv
FROM forecast_eligibility e
JOIN planned_items USING (item_id)
JOIN sales_metrics USING (item_id)
JOIN demand_size_features USING (item_id)
JOIN demand_gap_features USING (item_id)
JOIN demand_trend_features USING (item_id)
WHERE eligible
