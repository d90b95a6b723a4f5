-- Author fan-out keeping authorless articles as one null-author row.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
)
SELECT id, au.name AS author_name, news_site
FROM (SELECT *, unnest(authors) AS au FROM cur WHERE len(authors) > 0)
UNION ALL
SELECT id, NULL AS author_name, news_site FROM cur WHERE authors IS NULL OR len(authors) = 0
