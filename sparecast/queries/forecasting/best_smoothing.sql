-- uses: sizes_and_gaps
WITH widths AS (
    SELECT item_id, unnest(range(1, round_even(list_avg(gaps), 0)::INT + 1)) AS k FROM sizes_and_gaps
), blocks AS (
    SELECT item_id, k, (24 - t) // k AS age, sum(qty)::DOUBLE AS total
    FROM clipped_panel JOIN widths USING (item_id)
    WHERE t BETWEEN 25 % k AND 24
    GROUP BY ALL
), inputs AS (
    SELECT item_id, 'sizes' AS kind, 1 AS k, sizes AS xs FROM sizes_and_gaps
    UNION ALL SELECT item_id, 'gaps', 1, gaps FROM sizes_and_gaps
    UNION ALL SELECT item_id, 'blocks', k, list(total ORDER BY age DESC) FROM blocks GROUP BY item_id, k
), trials AS (
    SELECT item_id, kind, k, alpha,
           list_reduce(
               list_transform(xs, lambda x: {'v': x, 'loss': 0::DOUBLE}),
               lambda l, x: {'v': l.v + alpha * (x.v - l.v), 'loss': l.loss + (x.v - l.v) * (x.v - l.v)}
           ) AS fit
    FROM (SELECT *, unnest(range(10, 31)) / 100 AS alpha FROM inputs)
), ties AS (
    SELECT * FROM trials QUALIFY fit.loss <= min(fit.loss) OVER (PARTITION BY item_id, kind, k) * (1 + 1e-9)
)
SELECT item_id, kind, k, min(alpha) AS alpha, arg_min(fit.v, alpha) AS smoothed FROM ties GROUP BY item_id, kind, k
