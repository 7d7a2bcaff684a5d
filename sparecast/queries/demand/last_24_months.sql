-- uses: demand_panel
SELECT item_id, t - 7 AS t, qty, qty::DOUBLE AS y FROM demand_panel WHERE t >= 7
