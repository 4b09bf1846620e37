SELECT window_start, window_end, lang, term AS word, cnt FROM {stored_term_facts} WHERE kind = 'word'
