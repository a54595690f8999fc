-- Per document, the words inside any 13 consecutive words of a benchmark item, and those items.
WITH texts AS (
    SELECT doc_id, NULL::VARCHAR AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
item_starts AS (
    SELECT *, unnest(range(1, len(words) - width + 2)) AS start
    FROM (SELECT *, least(len(words), 13) AS width FROM worded WHERE doc_id IS NULL AND words != [])
),
windows AS (
    SELECT DISTINCT item_id, width, words[start:start + width - 1] AS phrase FROM item_starts
),
places AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS ahead
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM worded WHERE doc_id IS NOT NULL
    )
),
phrases AS (
    SELECT doc_id, place, width, ahead[1:width] AS phrase
    FROM places, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM phrases JOIN windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
