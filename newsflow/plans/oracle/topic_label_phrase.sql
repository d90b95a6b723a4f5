-- Best phrase-mode category per current article.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), docs AS (
  SELECT id, list_transform(regexp_extract_all(summary, '[\p{L}\p{N}]+'), lambda x: lower(x)) AS tl
  FROM cur WHERE summary IS NOT NULL AND summary <> ''
), cats AS (
  SELECT category, min(priority) AS priority FROM taxonomy GROUP BY category
), kw AS (
  SELECT category, list_transform(regexp_extract_all(k, '[\p{L}\p{N}]+'), lambda x: lower(x)) AS kt
  FROM (SELECT DISTINCT category, lower(keyword) AS k FROM taxonomy)
), pos AS (
  SELECT id, tl, unnest(range(1, len(tl) + 1)) AS i FROM docs
), hits AS (
  SELECT id, category, count(*) AS n FROM pos JOIN kw
    ON len(kt) > 0 AND tl[i] = kt[1] AND list_slice(tl, i, i + len(kt) - 1) = kt
  GROUP BY id, category
), scored AS (
  SELECT d.id, c.category,
         row_number() OVER (PARTITION BY d.id ORDER BY coalesce(h.n, 0) DESC, c.priority, c.category) AS rn
  FROM docs d CROSS JOIN cats c LEFT JOIN hits h ON h.id = d.id AND h.category = c.category
)
SELECT id, category FROM scored WHERE rn = 1
UNION ALL
SELECT id, '' AS category FROM cur WHERE summary IS NULL OR summary = ''
