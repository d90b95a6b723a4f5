-- First delivery of each id in feed order.
SELECT id, run_id, page_offset, position, title, summary, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, run_id, page_offset, position) AS rn
  FROM articles) WHERE rn = 1
