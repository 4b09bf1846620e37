SELECT day, lang, content_type, count(*) AS posts, count(DISTINCT author) AS authors
FROM (SELECT * REPLACE (coalesce(content_type, 'txt') AS content_type) FROM {posts})
GROUP BY CUBE (day, lang, content_type)
HAVING count(*) > 0
