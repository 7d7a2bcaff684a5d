-- uses: clipped_panel
SELECT item_id, count(*) FILTER (t < 25)::INT AS train_months,
       max(month) FILTER (t < 25) AS train_end, min(month) FILTER (t >= 25) AS test_start,
       max(y) AS max_qty, first(month ORDER BY y DESC, month) AS max_month,
       sum(y) FILTER (t < 25) AS train_total, avg(y) FILTER (t < 25) AS train_mean,
       sum(y) FILTER (t >= 25) AS test_total, avg(y) FILTER (t >= 25) AS test_mean,
       avg(y) FILTER (t BETWEEN 19 AND 24) AS last_6_mean, avg(y) FILTER (t BETWEEN 13 AND 24) AS last_12_mean,
       avg(y) FILTER (t BETWEEN 1 AND 24) AS last_24_mean
FROM clipped_panel
GROUP BY item_id
