-- The valid messages as events, with their time of arrival and their window.
SELECT msg_id,
       event_ts,
       tipo AS event_type,
       did AS author,
       if(tipo = 'post', coalesce(lower(string_split(langs[1], '-')[1]), 'und'), 'na') AS lang,
       CASE WHEN tipo <> 'post' THEN 'na'
            WHEN contains(embed_tipo, 'images') THEN 'img'
            WHEN contains(embed_tipo, 'video') THEN 'vid'
            WHEN contains(embed_tipo, 'external') THEN 'link'
            WHEN contains(embed_tipo, 'record') THEN 'cit'
            ELSE 'txt' END AS content_type,
       replace(texto, chr(0), '') AS text,
       logged_at,
       time_bucket(INTERVAL 30 SECONDS, event_ts) AS window_start
FROM {messages}
WHERE reason IS NULL
