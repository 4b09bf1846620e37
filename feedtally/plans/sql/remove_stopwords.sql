SELECT lang, term AS word, count(*) AS cnt, count(DISTINCT event_id) AS posts
FROM {post_terms}
WHERE kind = 'word'
GROUP BY ALL
