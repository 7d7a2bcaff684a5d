-- uses: abc_classes, supply_types
SELECT supply_type, abc_class, count(*) AS items, 100 * count(*) / sum(count(*)) OVER (PARTITION BY supply_type) AS pct
FROM abc_classes JOIN supply_types USING (item_id)
GROUP BY supply_type, abc_class
