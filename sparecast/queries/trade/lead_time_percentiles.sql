-- uses: deliveries
SELECT item_id, count(*) AS deliveries, quantile_cont(days::DOUBLE, 0.5) AS median_days,
       quantile_cont(days::DOUBLE, 0.9) AS p90_days, quantile_cont(days::DOUBLE, 0.95) AS p95_days
FROM deliveries
GROUP BY item_id
