WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))])
            AS phrase
    FROM worded
    WHERE is_item AND len(words) > 0
),
stretches AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
            AS phrase
    FROM worded JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id AS doc_id, len(words) AS n_words FROM worded WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
