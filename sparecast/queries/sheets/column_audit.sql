WITH filled AS (
    SELECT 'articles' AS table_name, (SELECT count(*) FROM articles) AS row_count, name, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM articles) ON COLUMNS(*))
    UNION ALL
    SELECT 'warehouse_stock' AS table_name, (SELECT count(*) FROM warehouse_stock) AS row_count, name, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM warehouse_stock) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_documents' AS table_name, (SELECT count(*) FROM erp_documents) AS row_count, name, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM erp_documents) ON COLUMNS(*))
    UNION ALL
    SELECT 'erp_lines' AS table_name, (SELECT count(*) FROM erp_lines) AS row_count, name, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM erp_lines) ON COLUMNS(*))
    UNION ALL
    SELECT 'demand_sheet' AS table_name, (SELECT count(*) FROM demand_sheet) AS row_count, name, value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM demand_sheet) ON COLUMNS(*))
), required (table_name, name) AS (
    VALUES ('articles', 'item_id'), ('articles', 'category'), ('articles', 'lifecycle_months'),
           ('demand_sheet', 'item_id'), ('demand_sheet', 'cluster')
)
SELECT table_name, name AS column_name, value IS NOT NULL AS present,
       max(row_count) OVER (PARTITION BY table_name) AS row_count, filled.row_count - value AS null_count
FROM filled FULL JOIN required USING (table_name, name)
