-- uses: feature_distributions
WITH fences AS (
    SELECT feature, p25 AS q1, p50 AS median, p75 AS q3,
           p25 - 1.5 * (p75 - p25) - 1e-9 AS low, p75 + 1.5 * (p75 - p25) + 1e-9 AS high
    FROM feature_distributions
)
SELECT feature, q1, median, q3,
       min(value) FILTER (value BETWEEN low AND high) AS low_whisker,
       max(value) FILTER (value BETWEEN low AND high) AS high_whisker,
       count(*) FILTER (value < low) AS low_outliers, count(*) FILTER (value > high) AS high_outliers
FROM fences JOIN clustering_values USING (feature)
GROUP BY feature, q1, median, q3
