-- uses: feature_correlations
WITH first_drops AS (
    SELECT feature_b FROM feature_correlations WHERE abs(correlation) >= 0.85
), second_drops AS (
    SELECT feature_b FROM feature_correlations WHERE abs(correlation) >= 0.70 AND feature_a NOT IN (FROM first_drops)
), verdicts AS (
    SELECT DISTINCT feature, place::INT AS place,
           CASE WHEN feature IN (FROM first_drops) THEN 1 WHEN feature IN (FROM second_drops) THEN 2 END AS dropped_in
    FROM candidate_values
)
SELECT *, dropped_in IS NULL AS kept FROM verdicts
