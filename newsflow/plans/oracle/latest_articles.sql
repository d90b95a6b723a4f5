-- Current version of each article: run of the latest delivery, first row of that run.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), ranked AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
  FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id
)
SELECT id, title, authors, news_site, summary, published_at, updated_at, featured, type, run_id, fetched_at
FROM ranked WHERE rn = 1
