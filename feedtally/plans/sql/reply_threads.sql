WITH RECURSIVE parents AS (
    SELECT post_uri, min(record ->> '$.reply.parent.uri') AS parent
    FROM {creates} WHERE post_uri IS NOT NULL GROUP BY post_uri
),
walks(post_uri, trail) AS (
    SELECT post_uri, [post_uri] FROM parents
    UNION ALL
    SELECT walks.post_uri, list_append(trail, parent)
    FROM walks JOIN parents ON parents.post_uri = trail[-1]
    WHERE parent IS NOT NULL AND NOT list_contains(trail, parent)
),
ended AS (
    SELECT post_uri, trail[-1] AS root_uri, (len(trail) - 1)::INTEGER AS depth,
           count(*) OVER (PARTITION BY trail[-1]) AS thread_posts
    FROM walks
    WHERE trail[-1] NOT IN (SELECT post_uri FROM parents WHERE parent IS NOT NULL)
)
SELECT post_uri, root_uri, depth, thread_posts FROM parents LEFT JOIN ended USING (post_uri)
