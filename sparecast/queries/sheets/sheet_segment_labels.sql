-- uses: tidy_demand_sheet, behaviour_classes
WITH segments AS (
    SELECT regexp_replace(item_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code,
           arg_min(frequency_class, item_id) AS segment
    FROM behaviour_classes
    GROUP BY code
)
SELECT row_no, item_id, code IS NOT NULL AS matched, segment
FROM tidy_demand_sheet LEFT JOIN segments ON code = item_id AND code <> ''
