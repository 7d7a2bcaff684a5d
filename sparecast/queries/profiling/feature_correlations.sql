-- uses: candidate_values
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN covar_pop(a.value, b.value) / (stddev_pop(a.value) * stddev_pop(b.value)) END AS correlation,
       coalesce(abs(correlation) >= 0.85, false) AS redundant
FROM candidate_values a
JOIN candidate_values b ON a.item_id = b.item_id AND a.place < b.place
GROUP BY a.feature, b.feature
