-- uses: clipped_panel
SELECT item_id, list(y ORDER BY t) AS sizes, list(gap ORDER BY t) AS gaps
FROM (
    SELECT *, (t - lag(t, 1, -1) OVER (PARTITION BY item_id ORDER BY t))::DOUBLE AS gap
    FROM clipped_panel
    WHERE t < 25 AND y > 0
)
GROUP BY item_id
