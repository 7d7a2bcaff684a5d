-- uses: demand_panel
SELECT item_id, t, month, greatest(qty, 0) AS qty, greatest(qty, 0)::DOUBLE AS y FROM demand_panel
