-- The frames that create a post, like, repost or follow.
SELECT *,
       split_part(collection, '.', 4) AS tipo,
       CASE WHEN tipo = 'post' THEN 'at://' || did || '/' || collection || '/' || rkey END AS post_uri
FROM {envelopes}
WHERE kind = 'commit' AND operation = 'create' AND collection IN {collections}
