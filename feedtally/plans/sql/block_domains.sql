SELECT window_start, window_end, lang, term AS domain, cnt
FROM {term_facts} AS used
WHERE kind = 'domain' AND NOT EXISTS {covering_entries}
