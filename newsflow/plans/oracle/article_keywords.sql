-- Distinct noun and adjective tokens as written, sorted and joined.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), words AS (
  SELECT DISTINCT lower(word) AS w FROM lexicon WHERE tag IN ('NOUN', 'ADJ')
), toks AS (
  SELECT id, unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+')) AS t FROM cur
  WHERE summary IS NOT NULL AND summary <> ''
), kws AS (
  SELECT id, string_agg(DISTINCT t, ', ' ORDER BY t) AS key_words
  FROM toks WHERE lower(t) IN (SELECT w FROM words) GROUP BY id
)
SELECT c.id, CASE WHEN c.summary IS NULL OR c.summary = '' THEN '' ELSE coalesce(k.key_words, 'None') END AS key_words
FROM cur c LEFT JOIN kws k ON k.id = c.id
