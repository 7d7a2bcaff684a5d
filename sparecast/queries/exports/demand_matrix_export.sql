-- uses: clipped_panel
SELECT item_id, brand, category,
       y[1] AS venta_2024_01, y[2] AS venta_2024_02, y[3] AS venta_2024_03, y[4] AS venta_2024_04,
       y[5] AS venta_2024_05, y[6] AS venta_2024_06, y[7] AS venta_2024_07, y[8] AS venta_2024_08,
       y[9] AS venta_2024_09, y[10] AS venta_2024_10, y[11] AS venta_2024_11, y[12] AS venta_2024_12,
       y[13] AS venta_2025_01, y[14] AS venta_2025_02, y[15] AS venta_2025_03, y[16] AS venta_2025_04,
       y[17] AS venta_2025_05, y[18] AS venta_2025_06, y[19] AS venta_2025_07, y[20] AS venta_2025_08,
       y[21] AS venta_2025_09, y[22] AS venta_2025_10, y[23] AS venta_2025_11, y[24] AS venta_2025_12,
       y[25] AS venta_2026_01, y[26] AS venta_2026_02, y[27] AS venta_2026_03, y[28] AS venta_2026_04,
       y[29] AS venta_2026_05, y[30] AS venta_2026_06, y[31] AS venta_2026_07
FROM articles
LEFT JOIN brands USING (brand_id)
JOIN (SELECT item_id, list(y ORDER BY t) AS y FROM clipped_panel GROUP BY item_id) USING (item_id)
