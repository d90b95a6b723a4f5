-- Per author: distinct articles and sites, first and last publication.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), fan AS (
  SELECT id, news_site, published_at, au.name AS author_name FROM (SELECT *, unnest(authors) AS au FROM cur WHERE len(authors) > 0)
)
SELECT author_name, count(DISTINCT id) AS n_articles, count(DISTINCT news_site) AS n_sites,
  min(CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS first_published, max(CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS last_published
FROM fan WHERE author_name IS NOT NULL GROUP BY author_name
