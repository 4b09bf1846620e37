SELECT event_id, term AS domain, count(*) AS cnt
FROM {post_terms}
WHERE kind = 'domain'
GROUP BY ALL
