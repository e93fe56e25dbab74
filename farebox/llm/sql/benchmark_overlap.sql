WITH texts AS (
    SELECT true AS is_item, coalesce(item_id::VARCHAR, '') AS item, NULL AS doc_id, text FROM benchmark
    UNION ALL
    SELECT false, NULL, doc_id, text FROM documents
), worded AS (
    SELECT is_item, item, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT item, least(len(words), 10) AS size, unnest(
        [array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]
    ) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM worded, (SELECT DISTINCT size FROM item_windows) WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + size)) AS word
    FROM document_windows JOIN item_windows USING (phrase)
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE NOT is_item
