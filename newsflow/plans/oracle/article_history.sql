-- Versions of each article: deliveries whose content differs from the one before.
WITH firsts AS (
  SELECT *, max(fetched_at) OVER (PARTITION BY id, run_id) AS t,
         row_number() OVER (PARTITION BY id, run_id ORDER BY page_offset, position) AS rn
  FROM articles
), bodies AS (
  SELECT *, row(title, authors, url, image_url, news_site, summary, published_at, updated_at, featured, launches, events, type) AS body
  FROM firsts WHERE rn = 1
), marked AS (
  SELECT *, row_number() OVER w = 1 OR body IS DISTINCT FROM lag(body) OVER w AS changed
  FROM bodies WINDOW w AS (PARTITION BY id ORDER BY t, run_id)
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, t AS valid_from, lead(t) OVER w AS valid_to,
       run_id, title, news_site, summary, published_at, updated_at
FROM marked WHERE changed WINDOW w AS (PARTITION BY id ORDER BY t, run_id)
