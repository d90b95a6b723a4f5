-- Author names sharing a normal form (NFC, lower case, collapsed spaces) with another stored name.
WITH names AS (
  SELECT au.name AS author_name FROM (SELECT unnest(authors) AS au FROM articles) WHERE au.name IS NOT NULL
), c AS (
  SELECT author_name, count(*) AS n, trim(regexp_replace(lower(nfc_normalize(author_name)), '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS normal_name
  FROM names GROUP BY author_name
), s AS (SELECT normal_name FROM c WHERE normal_name <> '' GROUP BY normal_name HAVING count(*) > 1)
SELECT c.normal_name, c.author_name, c.n FROM c JOIN s USING (normal_name)
