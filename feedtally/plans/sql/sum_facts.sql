SELECT event_type, count(*) AS cnt FROM {events} GROUP BY ALL
