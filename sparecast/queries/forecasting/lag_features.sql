-- uses: clipped_panel
SELECT item_id, month, y AS qty,
       year(month)::INT AS year, month(month)::INT AS month_no, quarter(month)::INT AS quarter,
       lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
       lag(y, 6) OVER w AS lag_6, lag(y, 12) OVER w AS lag_12, lag(y, 24) OVER w AS lag_24,
       round_even((sum(p.qty * 100) OVER w3)::DOUBLE / nullif(least(t, 3), 0), 0) / 100 AS mean_3,
       round_even((sum(p.qty * 100) OVER w6)::DOUBLE / nullif(least(t, 6), 0), 0) / 100 AS mean_6,
       round_even((sum(p.qty * 100) OVER w12)::DOUBLE / nullif(least(t, 12), 0), 0) / 100 AS mean_12,
       round_even((sum(p.qty * 100) OVER w24)::DOUBLE / nullif(least(t, 24), 0), 0) / 100 AS mean_24,
       t >= 25 AS is_test
FROM clipped_panel p
WINDOW w AS (PARTITION BY item_id ORDER BY t),
       w3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w6 AS (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING),
       w12 AS (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       w24 AS (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
