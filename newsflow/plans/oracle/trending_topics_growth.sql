-- Month-over-month change of distinct articles per topic over the full month grid.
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
), t AS (
  SELECT date_trunc('month', CASE WHEN regexp_full_match(c.published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(c.published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS month, l.category, count(DISTINCT c.id) AS n
  FROM cur c JOIN labels l ON l.id = c.id GROUP BY 1, 2
), b AS (SELECT min(month) AS lo, max(month) AS hi FROM t WHERE month IS NOT NULL
), months AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS month FROM b
), tcats AS (SELECT DISTINCT category FROM t WHERE month IS NOT NULL
), g AS (
  SELECT m.month, c.category, coalesce(t.n, 0) AS n FROM months m CROSS JOIN tcats c
  LEFT JOIN t ON t.month = m.month AND t.category = c.category
), w AS (SELECT *, coalesce(lag(n) OVER (PARTITION BY category ORDER BY month), 0) AS prev_n FROM g)
SELECT month, category, CAST(n AS BIGINT) AS n, CAST(prev_n AS BIGINT) AS prev_n, CAST(n - prev_n AS BIGINT) AS delta,
  CASE WHEN prev_n = 0 THEN NULL ELSE (n - prev_n) / prev_n END AS growth FROM w
