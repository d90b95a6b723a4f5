-- Ten words per category that its labelled articles hold more often than the others.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), labels AS (
  SELECT DISTINCT article_id AS id, lower(trim(label)) AS label FROM editor_labels
  WHERE NOT regexp_full_match(label, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
), docs AS (
  SELECT id, list_distinct(list_transform(regexp_extract_all(summary, '[\p{L}\p{N}]+'), lambda x: lower(x))) AS words
  FROM cur WHERE id IN (SELECT id FROM labels) AND regexp_matches(summary, '[\p{L}\p{N}]')
), cats AS (
  SELECT DISTINCT category FROM taxonomy
), owned AS (
  SELECT DISTINCT category, d.id FROM cats JOIN labels ON label = lower(trim(category)) JOIN docs d ON d.id = labels.id
), sizes AS (
  SELECT category, count(*) AS a, (SELECT count(*) FROM docs) - count(*) AS b FROM owned GROUP BY category
), words AS (
  SELECT id, unnest(words) AS word FROM docs
), counts AS (
  SELECT s.category, a, b, word, count(o.id) AS n_in, count(*) - count(o.id) AS n_out
  FROM sizes s CROSS JOIN words w LEFT JOIN owned o ON o.category = s.category AND o.id = w.id GROUP BY ALL
), scored AS (
  SELECT *, n_in * greatest(b, 1) - n_out * a AS gain FROM counts c
  WHERE NOT EXISTS (SELECT 1 FROM taxonomy t WHERE t.category = c.category AND contains(word, lower(keyword)))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY gain DESC, word) AS rank FROM scored WHERE gain > 0
)
SELECT category, CAST(rank AS INTEGER) AS rank, word, n_in, n_out, n_in / a - CASE WHEN b > 0 THEN n_out / b ELSE 0 END AS score
FROM ranked WHERE rank <= 10
