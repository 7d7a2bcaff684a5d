-- uses: clustering_values
WITH bins AS (
    SELECT feature, min(value) AS low, (max(value) - min(value)) / 30 AS width, unnest(range(1, 31))::INT AS bin
    FROM clustering_values
    GROUP BY feature
)
SELECT feature, bin, low + (bin - 1) * width AS lower_edge, low + bin * width AS upper_edge,
       count(*) FILTER (
           CASE WHEN width = 0 THEN bin = 1
                ELSE value > low + (bin - 1 - 1e-9) * width AND (bin = 30 OR value <= low + (bin - 1e-9) * width) END
       ) AS items
FROM bins JOIN clustering_values USING (feature)
GROUP BY feature, bin, low, width
