-- uses: last_24_months
WITH levels AS (
    SELECT item_id, sum(qty)::DOUBLE / 24 AS mean_qty, stddev_samp(y) AS std_qty, max(y) AS max_qty,
           quantile_cont(y, 0.5) AS median_qty, quantile_cont(y, 0.75) - quantile_cont(y, 0.25) AS iqr,
           list_avg(max(y, 3)) AS top_mean
    FROM last_24_months
    GROUP BY item_id
), peaks AS (
    SELECT item_id, count(*) FILTER (y > mean_qty + std_qty + 1e-9)::INT AS peak_months
    FROM last_24_months JOIN levels USING (item_id)
    GROUP BY item_id
)
SELECT item_id, mean_qty, std_qty, if(mean_qty > 0, std_qty / mean_qty, 0) AS cv, max_qty, median_qty, iqr,
       peak_months, if(mean_qty > 0, max_qty / mean_qty, 0) AS max_to_mean,
       if(mean_qty = 0, 0, top_mean / mean_qty) AS concentration
FROM levels JOIN peaks USING (item_id)
