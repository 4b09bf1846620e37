WITH tagged AS (
    SELECT event_id, hashtag, count(*) OVER (PARTITION BY hashtag) AS posts FROM {extract_hashtags}
)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts_both,
       a.posts AS posts_a, b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT event_id) FROM tagged) / (a.posts * b.posts) AS lift
FROM tagged AS a JOIN tagged AS b ON a.event_id = b.event_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.posts, b.posts
HAVING count(*) >= 2
