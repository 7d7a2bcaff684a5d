-- uses: last_24_months
WITH slopes AS (
    SELECT item_id, if(sum(qty) = 0, 0, regr_slope(y, t)) AS slope FROM last_24_months GROUP BY item_id
), seasons AS (
    SELECT a.item_id,
           CASE WHEN min(a.y) = max(a.y) OR min(b.y) = max(b.y) OR (sum(a.qty) = 0 AND sum(b.qty) = 0) THEN 0
                ELSE covar_pop(a.y, b.y) / (stddev_pop(a.y) * stddev_pop(b.y)) END AS r
    FROM last_24_months a
    JOIN last_24_months b ON b.item_id = a.item_id AND b.t = a.t + 12
    GROUP BY a.item_id
)
SELECT item_id, if(abs(slope) < 1e-12, 0, slope) AS trend_slope, if(abs(r) < 1e-12, 0, r) AS seasonal_corr
FROM slopes JOIN seasons USING (item_id)
