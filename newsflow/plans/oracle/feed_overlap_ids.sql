-- Ids delivered at two or more places within one run.
WITH pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS rn FROM feed_pages) WHERE rn = 1
), env AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j FROM pages
), okp AS (
  SELECT * FROM env WHERE j IS NOT NULL AND json_type(j, '$.results') = 'ARRAY'
), recs AS (
  SELECT o.page_id, o.run_id, o.resource, o.page_offset, o.requested_at, CAST(r.key AS INTEGER) AS position, r.value AS v
  FROM okp o, json_each(o.j, '$.results') r
), fields AS (
  SELECT *, CASE WHEN json_type(v) = 'OBJECT' THEN v END AS o FROM recs
), ids AS (SELECT run_id, page_offset, TRY_CAST(o->>'$.id' AS BIGINT) AS id FROM fields)
SELECT run_id, id, count(*) AS n, min(page_offset) AS first_offset, max(page_offset) AS last_offset
FROM ids WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) >= 2
