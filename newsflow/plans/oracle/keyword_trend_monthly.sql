-- Distinct current articles per calendar month and lower-cased keyword.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), words AS (
  SELECT DISTINCT lower(word) AS w FROM lexicon WHERE tag IN ('NOUN', 'ADJ')
), t AS (
  SELECT id, published_at, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+'))) AS keyword FROM cur
)
SELECT date_trunc('month', CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS month, keyword, count(DISTINCT id) AS n
FROM t WHERE keyword IN (SELECT w FROM words) AND CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END IS NOT NULL GROUP BY 1, 2
