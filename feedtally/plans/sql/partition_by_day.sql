SELECT 'posts' AS table_name, day, count(*) AS n_rows, count(*) AS total,
       coalesce(sum(length(text)), 0)::BIGINT AS chars
FROM {posts}
GROUP BY ALL
UNION ALL
SELECT 'word_facts', window_start::DATE, count(*), sum(cnt)::BIGINT, sum(length(term))::BIGINT
FROM {backfill_term_facts}
WHERE kind = 'word'
GROUP BY ALL
