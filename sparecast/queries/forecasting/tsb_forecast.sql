-- uses: sizes_and_gaps
SELECT item_id,
       list_reduce(sizes, lambda l, x: l + 0.1 * (x - l)) AS size_level,
       list_reduce(sold, lambda l, x: l + 0.1 * (x - l)) AS probability,
       coalesce(size_level * probability, 0) AS forecast
FROM (SELECT item_id, list((y > 0)::DOUBLE ORDER BY t) AS sold FROM clipped_panel WHERE t < 25 GROUP BY item_id)
LEFT JOIN sizes_and_gaps USING (item_id)
