-- uses: candidate_features
SELECT item_id, brand, units_24m, net_invoices, recent_ratio, peak_months, months_since_sale, trend_slope,
       seasonal_corr, active_cv
FROM candidate_features
