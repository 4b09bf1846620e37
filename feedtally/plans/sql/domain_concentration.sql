WITH per_author AS (
    SELECT term AS domain, author, count(*) AS links FROM {post_terms} WHERE kind = 'domain'
    GROUP BY ALL
)
SELECT domain, sum(links)::BIGINT AS cnt, count(*) AS authors,
       first(author ORDER BY links DESC, author) AS top_author, max(links) / sum(links) AS top_share
FROM per_author
GROUP BY domain
