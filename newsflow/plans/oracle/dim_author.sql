-- Distinct curated author names numbered in name order, null first.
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
), d AS (SELECT DISTINCT author_name FROM fan)
SELECT CAST(row_number() OVER (ORDER BY author_name NULLS FIRST) AS INTEGER) AS id_author, author_name FROM d
