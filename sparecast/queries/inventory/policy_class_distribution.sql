-- uses: abc_classes, supply_types, purchase_decisions, forecast_eligibility
SELECT variable, label, count(*) AS items, 100 * count(*) / (SELECT count(*) FROM abc_classes) AS pct
FROM (
    SELECT 'abc_class' AS variable, abc_class AS label FROM abc_classes
    UNION ALL SELECT 'supply_type', supply_type FROM supply_types
    UNION ALL SELECT 'decision', decision FROM purchase_decisions
    UNION ALL SELECT 'reason', reason FROM forecast_eligibility
)
GROUP BY variable, label
