-- uses: tidy_demand_sheet
WITH cells AS (
    SELECT row_no, item_id, string_split(replace(heading, 'setiembre', 'septiembre'), '_') AS parts,
           regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS typed
    FROM tidy_demand_sheet UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('^venta_')))
    WHERE item_id <> '' AND parts[2] NOT IN ('total', 'proyecto')
), numbers AS (
    SELECT *,
           list_position([
               'enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio',
               'julio', 'agosto', 'septiembre', 'octubre', 'noviembre', 'diciembre'
           ], parts[2]) AS named,
           if(regexp_full_match(typed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(typed AS DOUBLE), NULL) AS n
    FROM cells
)
SELECT row_no,
       last_day(make_date(if(named IS NULL, parts[2], parts[3])::INT, coalesce(named, parts[3]::INT), 1)) AS month,
       item_id, if(isfinite(n), n, 0) AS qty, coalesce(isfinite(n), false) AS readable
FROM numbers
