WITH totals AS (SELECT hashtag, sum(cnt)::BIGINT AS cnt FROM {hashtag_facts} GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY cnt DESC, hashtag))::INTEGER AS place, *
FROM totals
QUALIFY place <= 15
