-- uses: baseline_totals
WITH scores AS (
    SELECT family, scope, model, count(*) AS items,
           sum(actual_total) AS actual_total, sum(forecast_total) AS forecast_total,
           avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
           100 * sum(abs(error)) / nullif(sum(actual_total), 0) AS wape,
           100 * sum(error) / nullif(sum(actual_total), 0) AS bias_pct
    FROM (
        SELECT *, unnest(['all', 'category:' || category]) AS scope FROM baseline_totals JOIN articles USING (item_id)
    )
    WHERE scope IS NOT NULL
    GROUP BY family, scope, model
)
SELECT *, row_number() OVER (PARTITION BY family, scope ORDER BY round(wape, 2) NULLS LAST, model) = 1 AS is_best
FROM scores
