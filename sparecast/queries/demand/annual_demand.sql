-- uses: demand_panel
SELECT item_id, year(month)::INT AS year, sum(qty)::DOUBLE AS qty FROM demand_panel GROUP BY ALL
