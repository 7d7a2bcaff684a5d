-- uses: candidate_values
SELECT item_id, feature, value
FROM candidate_values
WHERE feature IN ('units_24m', 'net_invoices', 'recent_ratio', 'peak_months', 'months_since_sale', 'trend_slope',
                  'seasonal_corr', 'active_cv')
