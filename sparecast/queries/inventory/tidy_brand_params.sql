SELECT row_no, stocked,
       nullif(upper(regexp_replace(brand, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS name,
       regexp_replace(target_months, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS target
FROM brand_params
