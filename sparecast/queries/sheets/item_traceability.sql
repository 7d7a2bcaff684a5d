-- uses: tidy_demand_sheet
SELECT min(row_no) AS first_row_no, item_id, description, brand, category, count(*) AS row_count,
       count(*) OVER (PARTITION BY item_id) AS variants, count(*) OVER (PARTITION BY item_id) > 1 AS conflicting
FROM tidy_demand_sheet
WHERE item_id <> ''
GROUP BY item_id, description, brand, category
