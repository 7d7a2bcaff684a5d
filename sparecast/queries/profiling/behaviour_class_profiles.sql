-- uses: clustering_values, behaviour_classes
SELECT variable, label, feature, count(*) AS items, 100 * count(*) / (SELECT count(*) FROM candidate_features) AS pct,
       avg(value) AS mean, quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std,
       min(value) AS min_value, max(value) AS max_value
FROM candidate_values
JOIN (UNPIVOT behaviour_classes ON COLUMNS(* EXCLUDE item_id) INTO NAME variable VALUE label) USING (item_id)
WHERE feature IN (SELECT feature FROM clustering_values)
   OR feature IN ('customers', 'cv', 'active_months', 'longest_zero_run')
GROUP BY variable, label, feature
