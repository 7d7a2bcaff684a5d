-- uses: best_smoothing
SELECT a.item_id, s.alpha AS size_alpha, g.alpha AS gap_alpha, coalesce(s.smoothed / g.smoothed, 0) AS forecast
FROM articles a
LEFT JOIN best_smoothing s ON s.item_id = a.item_id AND s.kind = 'sizes'
LEFT JOIN best_smoothing g ON g.item_id = a.item_id AND g.kind = 'gaps'
