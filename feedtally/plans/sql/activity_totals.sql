SELECT sum(cnt)::BIGINT AS total_events,
       (sum(cnt) FILTER (event_type = 'post'))::BIGINT AS total_posts,
       (sum(cnt) FILTER (event_type = 'like'))::BIGINT AS total_likes,
       (sum(cnt) FILTER (event_type = 'repost'))::BIGINT AS total_reposts,
       (sum(cnt) FILTER (event_type = 'follow'))::BIGINT AS total_follows
FROM {filter_time_range}
