-- Pairs of distinct ORG/PERSON/LOC texts named in the same current article.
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
), e AS (SELECT DISTINCT id, text FROM spans WHERE label IN ('ORG', 'PERSON', 'LOC'))
SELECT a.text AS entity_a, b.text AS entity_b, count(*) AS n FROM e a JOIN e b ON a.id = b.id AND a.text < b.text GROUP BY 1, 2
