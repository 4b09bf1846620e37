-- What each day holds once the enclosing query's `texts` and their term facts are stored.
WITH stored AS (
    SELECT kind || '_facts' AS table_name, window_start::DATE AS day, count(*) AS cnt, term AS text
    FROM {terms_of_texts} WHERE NOT is_stopword
    GROUP BY kind, window_start, lang, term
    QUALIFY kind <> 'word'
         OR row_number() OVER (PARTITION BY kind, window_start, lang ORDER BY cnt DESC, term) <= 50
    UNION ALL
    SELECT 'posts', day, 1, text FROM texts
)
SELECT table_name, day, count(*) AS n_rows, sum(cnt)::BIGINT AS total,
       coalesce(sum(length(text)), 0)::BIGINT AS chars
FROM stored GROUP BY ALL
