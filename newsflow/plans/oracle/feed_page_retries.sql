-- Attempts per requested page and the outcome of the last one.
WITH pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS rn FROM feed_pages) WHERE rn = 1
)
SELECT run_id, page_offset, count(*) AS attempts, count(*) FILTER (WHERE status = 429) AS throttled,
  arg_max(status, (requested_at, page_id)) AS final_status, arg_max(status, (requested_at, page_id)) = 200 AS succeeded
FROM pages GROUP BY run_id, page_offset
