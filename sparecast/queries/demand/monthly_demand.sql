-- uses: demand_panel
SELECT item_id, month, qty::DOUBLE AS qty FROM demand_panel
