-- uses: item_revenue
WITH shares AS (
    SELECT item_id, qty_24m, est_revenue, row_number() OVER by_revenue AS place,
           coalesce(est_revenue / nullif(sum(est_revenue) OVER (), 0), 0) AS share,
           coalesce(sum(est_revenue) OVER by_revenue / nullif(sum(est_revenue) OVER (), 0), 0) AS cumulative_share
    FROM item_revenue
    WINDOW by_revenue AS (ORDER BY est_revenue DESC, item_id)
)
SELECT *,
       CASE WHEN est_revenue <= 0 THEN 'low' WHEN round_even(cumulative_share * 10000, 0) <= 8000 THEN 'high'
            WHEN round_even(cumulative_share * 10000, 0) <= 9500 THEN 'medium' ELSE 'low' END AS abc_class
FROM shares
