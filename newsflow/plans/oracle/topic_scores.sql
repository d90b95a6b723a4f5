-- Token-mode keyword scores: a token hits every one-word keyword it contains.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), docs AS (
  SELECT id, summary FROM cur WHERE summary IS NOT NULL AND summary <> ''
), cats AS (
  SELECT category FROM taxonomy GROUP BY category
), kw AS (
  SELECT DISTINCT category, lower(keyword) AS k FROM taxonomy WHERE NOT regexp_matches(keyword, '\s')
), toks AS (
  SELECT id, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+'))) AS t FROM docs
), hits AS (
  SELECT id, category, count(*) AS n FROM toks JOIN kw ON contains(t, k) GROUP BY id, category
)
SELECT d.id, c.category, CAST(coalesce(h.n, 0) AS BIGINT) AS score
FROM docs d CROSS JOIN cats c LEFT JOIN hits h ON h.id = d.id AND h.category = c.category
