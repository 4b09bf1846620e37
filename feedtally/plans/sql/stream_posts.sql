SELECT * EXCLUDE (msg_id), event_ts::DATE AS day FROM {select_posts}
