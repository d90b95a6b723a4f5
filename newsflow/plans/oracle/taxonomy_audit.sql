-- Articles that each keyword hits, and how many of them editors labelled alike.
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
), kw AS (
  SELECT DISTINCT category, lower(keyword) AS keyword FROM taxonomy
), docs AS (
  SELECT id, list_transform(regexp_extract_all(summary, '[\p{L}\p{N}]+'), lambda x: lower(x)) AS tl FROM cur
), toks AS (
  SELECT DISTINCT id, unnest(tl) AS t FROM docs
), token_hits AS (
  SELECT DISTINCT id, keyword FROM toks JOIN (SELECT DISTINCT keyword FROM kw WHERE NOT regexp_matches(keyword, '\s')) ON contains(t, keyword)
), phrases AS (
  SELECT keyword, regexp_extract_all(keyword, '[\p{L}\p{N}]+') AS kt FROM (SELECT DISTINCT keyword FROM kw)
), pos AS (
  SELECT id, tl, unnest(range(1, len(tl) + 1)) AS i FROM docs
), phrase_hits AS (
  SELECT DISTINCT id, keyword FROM pos JOIN phrases ON len(kt) > 0 AND tl[i] = kt[1] AND list_slice(tl, i, i + len(kt) - 1) = kt
), hits AS (
  SELECT id, keyword, max(tok) AS tok, max(phr) AS phr FROM (
    SELECT id, keyword, 1 AS tok, 0 AS phr FROM token_hits UNION ALL SELECT id, keyword, 0, 1 FROM phrase_hits) GROUP BY ALL
), counted AS (
  SELECT category, kw.keyword, CAST(coalesce(sum(tok), 0) AS BIGINT) AS n_token, CAST(coalesce(sum(phr), 0) AS BIGINT) AS n_phrase,
         count(*) FILTER (h.id IN (SELECT id FROM labels)) AS n_labelled,
         count(*) FILTER ((h.id, lower(trim(category))) IN (SELECT (id, label) FROM labels)) AS n_agree
  FROM kw LEFT JOIN hits h ON h.keyword = kw.keyword GROUP BY ALL
)
SELECT *, CASE WHEN n_labelled > 0 THEN n_agree / n_labelled END AS precision FROM counted
