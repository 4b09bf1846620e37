SELECT grain, time_bucket(('1 ' || grain)::INTERVAL, window_start) AS period_start,
       event_type, lang, content_type, sum(cnt)::BIGINT AS cnt, max(cnt) AS peak_cnt
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {event_facts})
GROUP BY ALL
