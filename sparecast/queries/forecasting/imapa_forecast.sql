-- uses: best_smoothing
SELECT a.item_id, count(k)::INT AS levels, coalesce(avg(smoothed / k), 0) AS forecast
FROM articles a
LEFT JOIN best_smoothing b ON b.item_id = a.item_id AND b.kind = 'blocks'
GROUP BY a.item_id
