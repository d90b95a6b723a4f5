-- Distinct curated topic labels numbered in code-point order.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), docs AS (
  SELECT id, summary FROM cur WHERE summary IS NOT NULL AND summary <> ''
), cats AS (
  SELECT category, min(priority) AS priority FROM taxonomy GROUP BY category
), kw AS (
  SELECT DISTINCT category, lower(keyword) AS k FROM taxonomy WHERE NOT regexp_matches(keyword, '\s')
), toks AS (
  SELECT id, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+'))) AS t FROM docs
), hits AS (
  SELECT id, category, count(*) AS n FROM toks JOIN kw ON contains(t, k) GROUP BY id, category
), scored AS (
  SELECT d.id, c.category,
         row_number() OVER (PARTITION BY d.id ORDER BY coalesce(h.n, 0) DESC, c.priority, c.category) AS rn
  FROM docs d CROSS JOIN cats c LEFT JOIN hits h ON h.id = d.id AND h.category = c.category
), labels AS (
  SELECT id, category FROM scored WHERE rn = 1
  UNION ALL
  SELECT id, '' AS category FROM cur WHERE summary IS NULL OR summary = ''
), fan AS (
  SELECT id, news_site, published_at, au.name AS author_name FROM (SELECT *, unnest(authors) AS au FROM cur WHERE len(authors) > 0)
), d AS (SELECT DISTINCT l.category FROM fan f JOIN labels l ON l.id = f.id)
SELECT CAST(row_number() OVER (ORDER BY category NULLS FIRST) AS INTEGER) AS id_category, category FROM d
