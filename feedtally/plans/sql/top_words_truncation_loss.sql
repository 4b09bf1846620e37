WITH counted AS (SELECT term, count(*) AS cnt FROM {post_terms} WHERE kind = 'word' GROUP BY ALL),
kept AS (
    SELECT term, sum(cnt)::BIGINT AS cnt FROM {backfill_term_facts} WHERE kind = 'word' GROUP BY ALL
)
SELECT term AS word, counted.cnt AS true_cnt, coalesce(kept.cnt, 0) AS stored_cnt,
       (true_cnt - stored_cnt) / true_cnt AS lost_share
FROM counted LEFT JOIN kept USING (term)
WHERE stored_cnt < true_cnt
