WITH main AS (
    SELECT author, lang AS main_lang
    FROM {events}
    WHERE event_type = 'post' AND lang <> 'und'
    GROUP BY author, lang
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, lang) = 1
)
SELECT author,
       count(*) AS events,
       count(*) FILTER (event_type = 'post') AS posts,
       count(*) FILTER (event_type = 'like') AS likes,
       count(*) FILTER (event_type = 'repost') AS reposts,
       count(*) FILTER (event_type = 'follow') AS follows,
       min(event_ts) AS first_ts,
       max(event_ts) AS last_ts,
       count(DISTINCT event_ts::DATE) AS active_days,
       main_lang
FROM {events} LEFT JOIN main USING (author)
GROUP BY author, main_lang
