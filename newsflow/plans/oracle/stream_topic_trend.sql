-- Topic trend over first deliveries, labelled on the first delivery's summary.
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, run_id, page_offset, position) AS rn
  FROM articles) WHERE rn = 1
), docs AS (
  SELECT id, summary FROM f WHERE summary IS NOT NULL AND summary <> ''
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
  UNION ALL SELECT id, '' FROM f WHERE summary IS NULL OR summary = ''
)
SELECT date_trunc('month', CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS month, l.category, count(*) AS n
FROM f JOIN labels l USING (id) GROUP BY 1, 2
