-- Current articles fanned out by author with entities, keywords and topic.
WITH RECURSIVE last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), sdocs AS (
  SELECT id, regexp_extract_all(summary, '[\p{L}\p{N}]+') AS tl FROM cur WHERE summary IS NOT NULL AND summary <> ''
), gz AS (
  SELECT phrase, label, regexp_extract_all(phrase, '[\p{L}\p{N}]+') AS pt FROM gazetteer
), spos AS (
  SELECT id, tl, unnest(range(1, len(tl) + 1)) AS i FROM sdocs
), cand AS (
  SELECT id, i, max(len(pt)) AS L,
         first(phrase ORDER BY len(pt) DESC, phrase) AS phrase,
         first(label ORDER BY len(pt) DESC, phrase) AS label
  FROM spos JOIN gz ON len(pt) > 0 AND tl[i] = pt[1] AND list_slice(tl, i, i + len(pt) - 1) = pt
  GROUP BY id, i
), nxt AS (
  SELECT c.id, c.i, min(c2.i) AS ni FROM cand c LEFT JOIN cand c2 ON c2.id = c.id AND c2.i >= c.i + c.L
  GROUP BY c.id, c.i
), sel AS (
  SELECT id, min(i) AS i FROM cand GROUP BY id
  UNION ALL
  SELECT n.id, n.ni FROM sel s JOIN nxt n ON n.id = s.id AND n.i = s.i WHERE n.ni IS NOT NULL
), spans AS (
  SELECT c.id, CAST(c.i - 1 AS INTEGER) AS start, c.phrase AS text, c.label FROM sel s JOIN cand c ON c.id = s.id AND c.i = s.i
), docs AS (
  SELECT id, summary FROM cur WHERE summary IS NOT NULL AND summary <> ''
), cats AS (
  SELECT category, min(priority) AS priority FROM taxonomy GROUP BY category
), kw AS (
  SELECT DISTINCT category, lower(keyword) AS k FROM taxonomy WHERE NOT regexp_matches(keyword, '\s')
), toks AS (
  SELECT id, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+'))) AS t FROM docs
), hits AS (
  SELECT id, category, count(*) AS n FROM toks JOIN kw ON contains(t, k) GROUP BY id, category
), scored AS (
  SELECT d.id, c.category,
         row_number() OVER (PARTITION BY d.id ORDER BY coalesce(h.n, 0) DESC, c.priority, c.category) AS rn
  FROM docs d CROSS JOIN cats c LEFT JOIN hits h ON h.id = d.id AND h.category = c.category
), labels AS (
  SELECT id, category FROM scored WHERE rn = 1
  UNION ALL
  SELECT id, '' AS category FROM cur WHERE summary IS NULL OR summary = ''
), words AS (
  SELECT DISTINCT lower(word) AS w FROM lexicon WHERE tag IN ('NOUN', 'ADJ')
), ktoks AS (
  SELECT id, unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+')) AS t FROM cur
  WHERE summary IS NOT NULL AND summary <> ''
), kws AS (
  SELECT id, string_agg(DISTINCT t, ', ' ORDER BY t) AS v FROM ktoks WHERE lower(t) IN (SELECT w FROM words) GROUP BY id
), ents AS (
  SELECT id,
    string_agg(DISTINCT text, ', ' ORDER BY text) FILTER (WHERE label = 'ORG') AS org,
    string_agg(DISTINCT text, ', ' ORDER BY text) FILTER (WHERE label = 'PERSON') AS per,
    string_agg(DISTINCT text, ', ' ORDER BY text) FILTER (WHERE label = 'LOC') AS loc
  FROM spans GROUP BY id
), fan AS (
  SELECT *, unnest(authors) AS au FROM cur WHERE len(authors) > 0
)
SELECT f.id, f.summary, f.news_site, f.published_at, f.updated_at, f.title, f.type, f.au.name AS author_name,
  coalesce(e.org, 'None') AS entity_company, coalesce(e.per, 'None') AS entity_people,
  coalesce(e.loc, 'None') AS entity_place, coalesce(k.v, 'None') AS key_words, l.category
FROM fan f LEFT JOIN ents e ON e.id = f.id LEFT JOIN kws k ON k.id = f.id JOIN labels l ON l.id = f.id
