-- uses: tidy_brand_params, tidy_demand_sheet
SELECT table_name, min(row_no) AS first_row_no, max(row_no) AS last_row_no, count(*) AS row_count
FROM (
    SELECT 'brand_params' AS table_name, [name] AS key, row_no FROM tidy_brand_params WHERE name IS NOT NULL
    UNION ALL SELECT 'lifecycle_params', [category, subcategory, item_type], row_no FROM lifecycle_params
    UNION ALL SELECT 'demand_sheet', [item_id], row_no FROM tidy_demand_sheet WHERE item_id <> ''
)
GROUP BY table_name, key
HAVING count(*) > 1
