-- Per site: hours from publication to update.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), l AS (
  SELECT news_site, (epoch_us(CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) - epoch_us(CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)) / 3600000000.0 AS lag FROM cur
)
SELECT news_site, count(*) AS n, avg(lag) AS mean_lag, quantile_disc(lag, 0.5) AS median_lag, max(lag) AS max_lag
FROM l WHERE lag IS NOT NULL GROUP BY news_site
