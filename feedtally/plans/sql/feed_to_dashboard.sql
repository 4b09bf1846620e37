-- The collector's messages take the place of the archived message log.
WITH topic_messages AS (
    SELECT row_number() OVER () AS msg_id,
           now() AS logged_at,
           json_object('tipo', tipo, 'did', did, 'timestamp', "timestamp", 'texto', texto,
                       'langs', langs::JSON, 'embed_tipo', embed_tipo)::VARCHAR AS payload
    FROM {collect_feed}
)
SELECT panel, place, item, cnt FROM {dashboard_refresh} WHERE hide_blocked
