SELECT item_id,
       max(price) FILTER (price_list = 11) AS price_11, max(price) FILTER (price_list = 12) AS price_12,
       max(price) FILTER (price_list = 13) AS price_13, max(price) FILTER (price_list = 14) AS price_14
FROM list_prices
GROUP BY item_id
