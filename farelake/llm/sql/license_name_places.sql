-- Each document's number of words, and the places where the bare name of a license stands.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words) + 1)) AS place, unnest([
        CASE
            WHEN words[i] = 'mit' AND words[i + 1] = 'license' THEN 'mit'
            WHEN words[i] = 'apache' AND words[i + 1] = 'license' THEN 'apache'
            WHEN words[i] = 'general' AND words[i + 1] = 'public' AND words[i + 2] = 'license' THEN 'gpl'
        END
        FOR i IN range(1, len(words) + 1)
    ]) AS label
    FROM split
)
SELECT
    doc_id, n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM places
GROUP BY doc_id, n_words
