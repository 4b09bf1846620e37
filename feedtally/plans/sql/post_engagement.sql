WITH signed AS (SELECT * FROM {creates} WHERE did IS NOT NULL),
posts AS (
    SELECT post_uri, min(did) AS author, make_timestamp(min(time_us)) AS posted_at
    FROM signed WHERE post_uri IS NOT NULL GROUP BY post_uri
),
reactions AS (SELECT tipo, did, record ->> '$.subject.uri' AS uri FROM signed),
answers AS (SELECT post_uri AS answer, record ->> '$.reply.parent.uri' AS uri FROM signed)
SELECT *,
       (SELECT count(DISTINCT did) FROM reactions WHERE uri = post_uri AND tipo = 'like') AS likers,
       (SELECT count(DISTINCT did) FROM reactions WHERE uri = post_uri AND tipo = 'repost')
           AS reposters,
       (SELECT count(DISTINCT answer) FROM answers WHERE uri = post_uri) AS replies
FROM posts
