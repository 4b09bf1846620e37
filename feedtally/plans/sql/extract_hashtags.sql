SELECT event_id, term AS hashtag, count(*) AS cnt
FROM {post_terms}
WHERE kind = 'hashtag'
GROUP BY ALL
