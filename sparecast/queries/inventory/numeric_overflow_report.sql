-- uses: inventory_coverage, abc_classes
WITH cells AS (
    SELECT 'on_hand' AS column_name, item_id, round(on_hand, 6) AS value, 1e3 AS bound, 1e-2 AS step
    FROM inventory_coverage
    UNION ALL SELECT 'units_24m', item_id, round(units_24m, 6), 1e14, 1e-4 FROM inventory_coverage
    UNION ALL SELECT 'coverage', item_id, round(coverage, 6), 1e2, 1e-2 FROM inventory_coverage
    UNION ALL SELECT 'est_revenue', item_id, round(est_revenue, 6), 1e4, 1e-2 FROM abc_classes
)
SELECT column_name, (row_number() OVER (PARTITION BY column_name ORDER BY value DESC, item_id))::INT AS place,
       item_id, value, bound - step AS max_allowed,
       max(abs(value)) OVER (PARTITION BY column_name) AS max_abs, count(*) OVER (PARTITION BY column_name) AS offenders
FROM cells
WHERE abs(value) > bound - step
QUALIFY place <= 20 AND max_abs >= bound
