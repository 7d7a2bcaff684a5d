-- The places and labels of the three base notices of license_report, for DuckDB.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(len(words))) AS word, unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split
), places AS (
    SELECT doc_id, word, CASE
        WHEN a = 'cc' AND b = 'by' THEN 'cc-by'
        WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
        WHEN a = 'all' AND b = 'rights' AND c = 'reserved' THEN 'reserved'
    END AS label
    FROM triples
    WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(word) AS first_word,
    max(word) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
