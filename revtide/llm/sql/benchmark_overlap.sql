WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, unnest([
        array_to_string(words[i:i + 12], ' ') FOR i IN generate_series(1, greatest(len(words) - 12, 1))
    ]) AS passage
    FROM split WHERE is_item AND len(words) > 0
), passages AS (
    SELECT id, unnest(generate_series(1, len(words) - width + 1)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)
    ]) AS passage
    FROM split, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS place FROM passages JOIN item_windows USING (passage))
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
