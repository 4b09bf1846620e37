SELECT facts.*, coalesce(label, 'Outro') AS label
FROM {event_facts} AS facts LEFT JOIN dim_language ON code = lang
