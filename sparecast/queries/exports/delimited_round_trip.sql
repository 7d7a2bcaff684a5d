SELECT nullif(item_id, '') AS item_id, nullif(description, '') AS description, brand_id,
       nullif(category, '') AS category, last_purchase_date, last_purchase_price, nullif(frozen, '') AS frozen
FROM articles
