-- Pairs of authors signing the same current article.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), n AS (
  SELECT DISTINCT id, au.name AS name FROM (SELECT id, unnest(authors) AS au FROM cur)
  WHERE au.name IS NOT NULL AND au.name <> ''
)
SELECT a.name AS author_a, b.name AS author_b, count(*) AS n FROM n a JOIN n b ON a.id = b.id AND a.name < b.name GROUP BY 1, 2
