WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id AS id, FALSE AS is_item, text FROM documents UNION ALL SELECT item_id, TRUE, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS length, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN generate_series(1, greatest(len(words) - 9, 1))]
    ) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT id, unnest(generate_series(1, len(words) - length + 1)) AS first, unnest(
        [array_to_string(words[i:i + length - 1], ' ') FOR i IN generate_series(1, len(words) - length + 1)]
    ) AS phrase
    FROM texts, (SELECT DISTINCT length FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + length)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
