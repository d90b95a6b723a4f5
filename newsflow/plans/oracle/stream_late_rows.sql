-- Stored rows fetched more than 30 days after publication.
SELECT id, run_id, page_offset, position,
  (epoch_us(fetched_at) - epoch_us(CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)) / 86400000000.0 AS lateness_days
FROM articles WHERE (epoch_us(fetched_at) - epoch_us(CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)) / 86400000000.0 > 30
