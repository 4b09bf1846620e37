WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY kind, term) AS posts
    FROM (SELECT DISTINCT event_id, kind, term FROM {post_terms})
),
scored AS (
    SELECT tags.term AS hashtag, words.term AS word, count(*) AS posts_both,
           words.posts AS word_posts, posts_both * posts_both / words.posts AS score
    FROM held AS tags JOIN held AS words USING (event_id)
    WHERE tags.kind = 'hashtag' AND words.kind = 'word' AND tags.term <> words.term
    GROUP BY tags.term, words.term, words.posts
    HAVING count(*) >= 2
)
SELECT hashtag,
       (row_number() OVER (PARTITION BY hashtag ORDER BY score DESC, word))::INTEGER AS place,
       word, posts_both, word_posts, score
FROM scored
QUALIFY place <= 10
