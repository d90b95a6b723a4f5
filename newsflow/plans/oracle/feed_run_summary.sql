-- Per fetch run: responses by outcome, records and distinct ids.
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
), flags AS (
  SELECT run_id, resource, status, requested_at, page_id IN (SELECT page_id FROM okp) AS ok,
    coalesce(json_array_length(CASE WHEN page_id IN (SELECT page_id FROM okp) THEN j END, '$.results'), 0) AS n_rec
  FROM env
), ids AS (
  SELECT run_id, count(DISTINCT TRY_CAST(o->>'$.id' AS BIGINT)) AS n_ids FROM fields GROUP BY run_id
)
SELECT f.run_id, min(resource) AS resource, count(*) AS n_pages, count(*) FILTER (WHERE ok) AS n_ok,
  count(*) FILTER (WHERE status = 429) AS n_throttled, count(*) FILTER (WHERE status NOT IN (200, 429)) AS n_failed,
  count(*) FILTER (WHERE status = 200 AND NOT ok) AS n_bad_body, CAST(sum(n_rec) AS BIGINT) AS n_records,
  coalesce(max(i.n_ids), 0) AS n_ids, min(requested_at) AS first_request, max(requested_at) AS last_request
FROM flags f LEFT JOIN ids i ON i.run_id = f.run_id GROUP BY f.run_id
