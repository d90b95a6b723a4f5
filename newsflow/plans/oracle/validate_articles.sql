-- Failed record rules per stored row.
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, page_offset, position) AS rn FROM articles) WHERE rn = 1
), checks AS (
  SELECT run_id, page_offset, position, id, 'no_summary' AS reason FROM r
    WHERE summary IS NULL OR regexp_full_match(summary, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') OR summary = 'None'
  UNION ALL SELECT run_id, page_offset, position, id, 'bad_published_at' FROM r WHERE CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN try_cast(published_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END IS NULL
  UNION ALL SELECT run_id, page_offset, position, id, 'no_site' FROM r WHERE news_site IS NULL OR regexp_full_match(news_site, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
  UNION ALL SELECT run_id, page_offset, position, id, 'no_authors' FROM r WHERE authors IS NULL OR len(authors) = 0
  UNION ALL SELECT run_id, page_offset, position, id, 'blank_author' FROM r
    WHERE len(list_filter(authors, lambda a: a.name IS NULL OR regexp_full_match(a.name, '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))) > 0
  UNION ALL SELECT run_id, page_offset, position, id, 'bad_type' FROM r WHERE type IS NULL OR type NOT IN ('article', 'blog', 'report')
)
SELECT * FROM checks
