-- First occurrence of each article record id in feed order over successful responses.
WITH pages AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS rn FROM feed_pages) WHERE rn = 1
), okp AS (
  SELECT * FROM pages WHERE resource = 'articles' AND status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), recs AS (
  SELECT o.page_id, o.requested_at, CAST(r.key AS INTEGER) AS position, r.value AS v
  FROM okp o, json_each(o.body, '$.results') r WHERE json_type(r.value) = 'OBJECT'
), typed AS (
  SELECT page_id, requested_at, position, TRY_CAST(v->>'$.id' AS BIGINT) AS id, v->>'$.title' AS title,
    from_json(v->'$.authors', '[{"name": "VARCHAR", "socials": {"x": "VARCHAR", "linkedin": "VARCHAR"}}]') AS authors,
    v->>'$.url' AS url, v->>'$.image_url' AS image_url, v->>'$.news_site' AS news_site, v->>'$.summary' AS summary,
    v->>'$.published_at' AS published_at, v->>'$.updated_at' AS updated_at,
    TRY_CAST(v->>'$.featured' AS BOOLEAN) AS featured, 'article' AS type
  FROM recs
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_at, page_id, position) AS rn FROM typed WHERE id IS NOT NULL
)
SELECT id, title, authors, url, image_url, news_site, summary, published_at, updated_at, featured, type, page_id, position FROM ranked WHERE rn = 1
