-- Site names sharing a normal form with another stored name.
WITH c AS (
  SELECT news_site, count(*) AS n, trim(regexp_replace(lower(news_site), '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS normal_name
  FROM articles WHERE news_site IS NOT NULL GROUP BY news_site
), s AS (SELECT normal_name FROM c WHERE normal_name <> '' GROUP BY normal_name HAVING count(*) > 1)
SELECT c.normal_name, c.news_site, c.n FROM c JOIN s USING (normal_name)
