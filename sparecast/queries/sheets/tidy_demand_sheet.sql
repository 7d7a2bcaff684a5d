SELECT * REPLACE (regexp_replace(item_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS item_id) FROM demand_sheet
