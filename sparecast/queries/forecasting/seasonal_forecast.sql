-- uses: clipped_panel
-- The offsets are kept as a queue, with that of the next month in front.
WITH RECURSIVE series AS (
    SELECT item_id, list(y ORDER BY t) AS ys, avg(y) FILTER (t < 24) AS mean FROM clipped_panel GROUP BY item_id
), states AS (
    SELECT item_id, ys, alpha, 0 AS seen, mean AS base, 0::DOUBLE AS loss,
           list_transform(range(1, 13), lambda m: (ys[m] + ys[m + 12]) / 2 - mean) AS offsets
    FROM (SELECT *, unnest(range(10, 31)) / 100 AS alpha FROM series)
    UNION ALL
    SELECT item_id, ys, alpha, seen + 1, base + alpha * miss, loss + miss * miss,
           list_append(offsets[2:], offsets[1] + 0.1::DOUBLE * miss)
    FROM (SELECT *, ys[seen + 1] - base - offsets[1] AS miss FROM states WHERE seen < 25)
), ties AS (
    SELECT * FROM states WHERE seen = 25
    WINDOW item AS (PARTITION BY item_id)
    QUALIFY loss - min(loss) OVER item <= 1e-9 * (1 + min(loss) OVER item)
), tested AS (
    SELECT *, base + offsets[t - 24] AS smoothed
    FROM (SELECT * FROM ties QUALIFY alpha = min(alpha) OVER (PARTITION BY item_id))
    JOIN clipped_panel USING (item_id)
    WHERE t >= 25
)
SELECT item_id, 'seasonal_naive' AS model, month, y AS actual, ys[t - 11] AS forecast, NULL::DOUBLE AS alpha FROM tested
UNION ALL
SELECT item_id, 'seasonal_smoothing', month, y, CASE WHEN smoothed < 1e-9 THEN 0 ELSE smoothed END, alpha FROM tested
