WITH daily AS (
    SELECT day, term AS hashtag, count(*) AS cnt
    FROM {post_terms} AS used
    WHERE kind = 'hashtag' AND NOT EXISTS {covering_entries}
    GROUP BY ALL
),
compared AS (
    SELECT today.*, coalesce(eve.cnt, 0) AS prev_cnt, (today.cnt + 1) / (prev_cnt + 1) AS growth
    FROM daily AS today
    LEFT JOIN daily AS eve ON eve.hashtag = today.hashtag AND eve.day = today.day - 1
)
SELECT day,
       (row_number() OVER (PARTITION BY day ORDER BY growth DESC, cnt DESC, hashtag))::INTEGER
           AS place,
       hashtag, cnt, prev_cnt, growth
FROM compared
WHERE cnt > prev_cnt
QUALIFY place <= 15
