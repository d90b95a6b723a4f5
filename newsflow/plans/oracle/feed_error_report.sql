-- Responses failed with an HTTP error other than throttling.
SELECT run_id, resource, page_offset, page_id, status, requested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id) AS rn FROM feed_pages) WHERE rn = 1 AND status NOT IN (200, 429)
