SELECT day, lang, kind,
       (row_number() OVER (PARTITION BY day, lang, kind ORDER BY cnt DESC, term))::INTEGER AS place,
       term, cnt
FROM (SELECT day, lang, kind, term, count(*) AS cnt FROM {post_terms} GROUP BY ALL) AS used
WHERE NOT EXISTS {covering_entries}
QUALIFY place <= 15
