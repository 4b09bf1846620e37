-- One row per word, hashtag and domain in the enclosing query's `texts`, stopwords included.
WITH tokens AS (
    SELECT *, unnest(regexp_split_to_array(lower(text), '[\s\x0B]+')) AS token FROM texts
),
found AS (
    SELECT * EXCLUDE (token), 'word' AS kind, regexp_replace(token, '\P{L}', '', 'g') AS term
    FROM tokens WHERE NOT contains(token, 'http')
    UNION ALL
    SELECT *, 'hashtag', unnest(regexp_extract_all(lower(text), '#([\p{L}0-9_]+)', 1)) FROM texts
    UNION ALL
    SELECT *, 'domain', unnest(regexp_extract_all(lower(text), 'https?://([^/\s\x0B]+)', 1))
    FROM texts
)
SELECT * EXCLUDE (text), kind = 'word' AND term IN {stopwords} AS is_stopword
FROM found
WHERE length(term) >= if(kind = 'hashtag', 2, 3)
