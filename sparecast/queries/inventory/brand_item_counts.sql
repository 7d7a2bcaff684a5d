SELECT brand_id, brand, count(*) AS items, (row_number() OVER (ORDER BY count(*) DESC, brand, brand_id))::INT AS place
FROM articles JOIN brands USING (brand_id)
WHERE trim(brand, ' ') <> ''
GROUP BY brand_id, brand
