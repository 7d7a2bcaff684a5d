-- uses: last_24_months
WITH zero_runs AS (
    SELECT item_id, count(*) AS run_length
    FROM (
        SELECT item_id, t - row_number() OVER (PARTITION BY item_id ORDER BY t) AS run FROM last_24_months WHERE y = 0
    )
    GROUP BY item_id, run
)
SELECT item_id,
       count(*) FILTER (y > 0)::INT AS active_months,
       100 * count(*) FILTER (y = 0) / 24 AS zero_pct,
       coalesce(sum(qty)::DOUBLE / nullif(active_months, 0), 0) AS mean_when_active,
       coalesce(24 / nullif(active_months, 0), 24) AS adi,
       coalesce(any_value(longest), 0)::INT AS longest_zero_run,
       coalesce(23 - max(t) FILTER (y > 0), 24)::INT AS months_since_sale,
       coalesce(stddev_pop(y) FILTER (y > 0) / avg(y) FILTER (y > 0), 0) AS active_cv
FROM last_24_months
LEFT JOIN (SELECT item_id, max(run_length) AS longest FROM zero_runs GROUP BY item_id) USING (item_id)
GROUP BY item_id
