-- Per run: lateness of first deliveries.
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, run_id, page_offset, position) AS rn
  FROM articles) WHERE rn = 1
), d AS (
  SELECT run_id, (epoch_us(fetched_at) - epoch_us(CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)) / 86400000000.0 AS d FROM f
)
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE d > 30) AS n_late, max(d) AS max_lateness
FROM d WHERE d IS NOT NULL GROUP BY run_id
