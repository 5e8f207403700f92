WITH split AS (
  SELECT is_item, id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
runs AS (
  SELECT is_item, id, width,
         unnest(generate_series(1, len(words) - width + 1)) AS place,
         unnest([array_to_string(words[i:i + width - 1], ' ')
                 FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
  FROM split JOIN widths ON NOT is_item OR width = least(len(words), 13)
),
hits AS (
  SELECT d.id, b.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS word
  FROM runs d JOIN runs b USING (phrase)
  WHERE b.is_item AND NOT d.is_item
),
totals AS (
  SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
  FROM hits
  GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(totals.n_hit, 0) AS n_hit, coalesce(totals.n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN totals USING (id)
WHERE NOT is_item
