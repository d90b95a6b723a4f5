-- Articles with conflicting editor labels.
WITH l AS (
  SELECT article_id, editor, labeled_at, lower(trim(label)) AS label FROM editor_labels WHERE label IS NOT NULL
), latest AS (
  SELECT article_id, label AS latest_label FROM (
    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY labeled_at DESC, editor) AS rn FROM l) WHERE rn = 1
)
SELECT article_id, count(*) AS n_labels, count(DISTINCT label) AS n_distinct, max(latest_label) AS latest_label
FROM l JOIN latest USING (article_id) GROUP BY article_id HAVING count(DISTINCT label) >= 2
