SELECT item_id, a.category, a.subcategory, a.item_type, row_no IS NOT NULL AS matched, lifecycle_months
FROM articles a
LEFT JOIN lifecycle_params p
       ON p.category IS NOT DISTINCT FROM a.category
      AND p.subcategory IS NOT DISTINCT FROM a.subcategory
      AND p.item_type IS NOT DISTINCT FROM a.item_type
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY row_no) = 1
