SELECT window_start, window_end, lang, term AS domain, cnt FROM {term_facts} WHERE kind = 'domain'
