-- Stored rows occurring more than once.
SELECT run_id, page_offset, position, id, count(*) AS copies FROM articles
GROUP BY ALL HAVING count(*) > 1
