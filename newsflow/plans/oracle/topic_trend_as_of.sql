-- Articles per month and topic as they stood at the start of every past month.
WITH span AS (
  SELECT date_trunc('month', min(fetched_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH AS a, date_trunc('month', max(fetched_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH AS b FROM articles
), dates AS (
  SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS as_of FROM span
), seen AS (
  SELECT d.as_of, a.id, a.run_id, a.page_offset, a.position, a.fetched_at, a.summary, a.published_at
  FROM dates d JOIN articles a ON a.fetched_at AT TIME ZONE 'UTC' < d.as_of
), last_run AS (
  SELECT as_of, id, run_id FROM seen QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY fetched_at DESC, run_id DESC) = 1
), cur AS (
  SELECT s.* FROM seen s JOIN last_run USING (as_of, id, run_id)
  QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY page_offset, position) = 1
), texts AS (
  SELECT DISTINCT summary FROM cur WHERE summary <> ''
), cats AS (
  SELECT category, min(priority) AS priority FROM taxonomy GROUP BY category
), kw AS (
  SELECT DISTINCT category, lower(keyword) AS k FROM taxonomy WHERE NOT regexp_matches(keyword, '\s')
), toks AS (
  SELECT summary, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+'))) AS t FROM texts
), hits AS (
  SELECT summary, category, count(*) AS n FROM toks JOIN kw ON contains(t, k) GROUP BY summary, category
), labels AS (
  SELECT t.summary, c.category FROM texts t CROSS JOIN cats c LEFT JOIN hits h ON h.summary = t.summary AND h.category = c.category
  QUALIFY row_number() OVER (PARTITION BY t.summary ORDER BY coalesce(h.n, 0) DESC, c.priority, c.category) = 1
)
SELECT CAST(as_of AS TIMESTAMP) AS as_of,
  CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})')
    THEN date_trunc('month', TRY_CAST(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS month,
  coalesce(labels.category, '') AS category, count(*) AS n
FROM cur LEFT JOIN labels USING (summary) GROUP BY 1, 2, 3
