SELECT window_start, window_end, lang, term AS word, cnt FROM {term_facts} WHERE kind = 'word'
