SELECT kind, window_start, window_start + INTERVAL 30 SECONDS AS window_end, lang, term,
       count(*) AS cnt
FROM {post_terms}
GROUP BY kind, window_start, lang, term
QUALIFY kind <> 'word'
     OR row_number() OVER (PARTITION BY kind, window_start, lang ORDER BY cnt DESC, term) <= 50
