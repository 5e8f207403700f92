WITH RECURSIVE split AS (
  SELECT doc_id,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x20\x09-\x0D]+') AS words
  FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingled AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five_words AS shingle
  FROM placed
  WINDOW five_words AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY place <= greatest(n - 4, 1)
),
sets AS (SELECT doc_id, count(shingle) AS size FROM split LEFT JOIN shingled USING (doc_id) GROUP BY doc_id),
postings AS (SELECT * FROM shingled JOIN sets USING (doc_id)),
links AS MATERIALIZED (
  SELECT a.doc_id, b.doc_id AS other_id
  FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach AS (
  SELECT doc_id, doc_id AS reached FROM sets
  UNION
  SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, any_value(size) AS n_shingles, min(reached) AS component_id
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
