-- uses: recent_sales
WITH totals AS (
    SELECT item_id, partner_id, partner_name, coalesce(sum(net_qty), 0) AS units, max(doc_date) AS last_date,
           count(DISTINCT doc_id) FILTER (doc_type = 'sales_invoice')
               - count(DISTINCT doc_id) FILTER (doc_type = 'sales_credit') AS net_documents
    FROM recent_sales
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (
           PARTITION BY item_id
           ORDER BY units DESC, net_documents DESC, last_date DESC, partner_id NULLS LAST, partner_name NULLS LAST
       ))::INT AS place,
       partner_id, concat(partner_id, ' - ', partner_name) AS label, units::DOUBLE AS units, net_documents, last_date
FROM totals
QUALIFY place <= 5
