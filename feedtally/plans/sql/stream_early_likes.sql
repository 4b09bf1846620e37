WITH dated AS (SELECT * FROM {creates} WHERE time_us > 0 AND did IS NOT NULL)
SELECT DISTINCT post.post_uri, make_timestamp(post.time_us) AS posted_at,
       reaction.did AS liker, make_timestamp(reaction.time_us) AS liked_at
FROM dated AS post JOIN dated AS reaction ON (reaction.record ->> '$.subject.uri') = post.post_uri
WHERE reaction.tipo = 'like' AND reaction.time_us - post.time_us BETWEEN 0 AND 600000000
