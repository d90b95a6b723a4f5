-- Ids whose first and last delivered versions get different topic labels.
WITH v AS (
  SELECT *, concat_ws(':', run_id, page_offset, position) AS rk FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, page_offset, position) AS rn FROM articles) WHERE rn = 1
), docs AS (
  SELECT rk, summary FROM v WHERE summary IS NOT NULL AND summary <> ''
), cats AS (
  SELECT category, min(priority) AS priority FROM taxonomy GROUP BY category
), kw AS (
  SELECT DISTINCT category, lower(keyword) AS k FROM taxonomy WHERE NOT regexp_matches(keyword, '\s')
), toks AS (
  SELECT rk, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+'))) AS t FROM docs
), hits AS (
  SELECT rk, category, count(*) AS n FROM toks JOIN kw ON contains(t, k) GROUP BY rk, category
), scored AS (
  SELECT d.rk, c.category,
         row_number() OVER (PARTITION BY d.rk ORDER BY coalesce(h.n, 0) DESC, c.priority, c.category) AS rn
  FROM docs d CROSS JOIN cats c LEFT JOIN hits h ON h.rk = d.rk AND h.category = c.category
), labels AS (
  SELECT rk, category FROM scored WHERE rn = 1
  UNION ALL SELECT rk, '' FROM v WHERE summary IS NULL OR summary = ''
), o AS (
  SELECT v.id, l.category,
    row_number() OVER (PARTITION BY v.id ORDER BY v.fetched_at, v.run_id, v.page_offset, v.position) AS first_rn,
    row_number() OVER (PARTITION BY v.id ORDER BY v.fetched_at DESC, v.run_id DESC, v.page_offset DESC, v.position DESC) AS last_rn,
    count(*) OVER (PARTITION BY v.id) AS n_versions
  FROM v JOIN labels l USING (rk)
)
SELECT f.id, f.category AS first_category, l.category AS last_category, f.n_versions
FROM o f JOIN o l ON f.id = l.id AND f.first_rn = 1 AND l.last_rn = 1 WHERE f.category <> l.category
