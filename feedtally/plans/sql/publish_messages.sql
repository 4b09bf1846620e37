SELECT tipo,
       'tipo,did,timestamp' || if(tipo = 'post', ',texto,langs,embed_tipo', '') AS fields,
       count(*) AS messages
FROM {creates}
GROUP BY ALL
