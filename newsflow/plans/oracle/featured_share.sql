-- Share of featured current articles per site and year.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), y AS (SELECT news_site, CAST(year(CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS INTEGER) AS year, featured FROM cur)
SELECT news_site, year, count(*) AS n, count(*) FILTER (WHERE featured) AS n_featured,
  count(*) FILTER (WHERE featured) / count(*) AS share
FROM y WHERE year IS NOT NULL GROUP BY 1, 2
