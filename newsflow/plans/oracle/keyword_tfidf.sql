-- Top five terms per summary by tf * ln(N / df).
WITH last_run AS (
  SELECT id, run_id FROM (
    SELECT id, run_id, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, run_id DESC) AS rn
    FROM articles) WHERE rn = 1
), cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, row_number() OVER (PARTITION BY a.id ORDER BY a.page_offset, a.position) AS rn
    FROM articles a JOIN last_run l ON a.id = l.id AND a.run_id = l.run_id) WHERE rn = 1
), docs AS (SELECT id, summary FROM cur WHERE summary IS NOT NULL AND summary <> ''
), t AS (SELECT id, lower(unnest(regexp_extract_all(summary, '[\p{L}\p{N}]+'))) AS term FROM docs
), tf AS (SELECT id, term, count(*) AS tf FROM t GROUP BY 1, 2
), df AS (SELECT term, count(*) AS df FROM tf GROUP BY 1
), w AS (SELECT tf.id, tf.term, tf.tf * ln((SELECT count(*) FROM docs) / df.df) AS weight FROM tf JOIN df USING (term)
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY weight DESC, term) AS INTEGER) AS rank FROM w)
SELECT id, rank, term, weight FROM r WHERE rank <= 5
