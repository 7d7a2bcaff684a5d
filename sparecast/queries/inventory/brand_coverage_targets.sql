-- uses: planned_items, tidy_brand_params
WITH first_rows AS (
    SELECT name,
           if(regexp_full_match(target, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(target AS DOUBLE), 0) AS n
    FROM tidy_brand_params
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_no) = 1
)
SELECT brand, count(*) AS items, if(isfinite(n), n, 0) AS target_months, name IS NULL AS needs_review
FROM planned_items
LEFT JOIN first_rows ON name = upper(regexp_replace(brand, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
GROUP BY ALL
