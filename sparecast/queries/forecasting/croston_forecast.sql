-- uses: sizes_and_gaps
SELECT item_id,
       list_reduce(sizes, lambda l, x: l + 0.1 * (x - l)) AS size_level,
       list_reduce(gaps, lambda l, x: l + 0.1 * (x - l)) AS gap_level,
       coalesce(size_level / gap_level, 0) AS croston,
       0.95 * croston AS croston_sba
FROM articles LEFT JOIN sizes_and_gaps USING (item_id)
