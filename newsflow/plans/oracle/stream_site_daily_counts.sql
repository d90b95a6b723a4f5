-- Delivered rows per UTC arrival day and news site.
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, news_site, count(*) AS n FROM articles GROUP BY 1, 2
