-- Missing-value spellings per field over current articles.
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), v AS (
  SELECT id, 'title' AS field, title AS x FROM cur UNION ALL SELECT id, 'summary', summary FROM cur
  UNION ALL SELECT id, 'news_site', news_site FROM cur UNION ALL SELECT id, 'published_at', published_at FROM cur
  UNION ALL SELECT id, 'updated_at', updated_at FROM cur
), s AS (
  SELECT id, field, CASE WHEN x IS NULL THEN 'null' WHEN x = '' THEN 'empty'
    WHEN regexp_full_match(x, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') THEN 'blank' WHEN x = 'None' THEN 'none_text' END AS spelling FROM v
)
SELECT field, spelling, count(DISTINCT id) AS n FROM s WHERE spelling IS NOT NULL GROUP BY 1, 2
