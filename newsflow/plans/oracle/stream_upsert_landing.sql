-- Per id, the version of the last run (by run start, then run id), first in that run.
WITH starts AS (SELECT run_id, min(fetched_at) AS run_start FROM articles GROUP BY run_id),
ranked AS (
  SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY s.run_start DESC, a.run_id DESC, a.page_offset, a.position) AS rn
  FROM articles a JOIN starts s USING (run_id)
)
SELECT id, title, news_site, summary, published_at, updated_at, type, run_id FROM ranked WHERE rn = 1
