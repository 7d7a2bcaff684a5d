-- uses: recent_sales
WITH totals AS (
    SELECT item_id, seller_id, seller_name, coalesce(sum(net_qty), 0) AS units, max(doc_date) AS last_date,
           count(DISTINCT doc_id) FILTER (doc_type = 'sales_invoice')
               - count(DISTINCT doc_id) FILTER (doc_type = 'sales_credit') AS net_documents
    FROM recent_sales
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (
           PARTITION BY item_id ORDER BY units DESC, net_documents DESC, last_date DESC, seller_id NULLS LAST
       ))::INT AS place,
       seller_id,
       concat(seller_id, ' - ', coalesce(seller_name, 'no seller')) AS label,
       units::DOUBLE AS units, net_documents, last_date,
       totals.units::DOUBLE / nullif(sum(totals.units) OVER (PARTITION BY item_id), 0) AS share
FROM totals
QUALIFY place <= 2
