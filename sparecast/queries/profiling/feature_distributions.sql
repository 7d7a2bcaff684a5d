-- uses: clustering_values
SELECT feature, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, max(value) AS max_value,
       quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.10) AS p10,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.50) AS p50, quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.90) AS p90, quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.97) AS p97,
       quantile_cont(value, 0.99) AS p99,
       CASE WHEN n >= 3 THEN if(min_value = max_value, 0, skewness(value)) END AS skewness,
       CASE WHEN n >= 4 THEN if(min_value = max_value, 0, kurtosis(value)) END AS kurtosis,
       max_value / nullif(p97, 0) AS max_to_p97, abs(min_value / nullif(p01, 0)) AS min_to_p01
FROM clustering_values
GROUP BY feature
