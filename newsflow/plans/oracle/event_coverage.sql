-- Current articles per listed event.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), e AS (SELECT id, unnest(events) AS e FROM cur)
SELECT e.event_id, min(e.provider) AS provider, count(DISTINCT id) AS n_articles FROM e
WHERE e.event_id IS NOT NULL GROUP BY 1
