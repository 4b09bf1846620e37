SELECT place, term AS word, cnt FROM {term_panels} WHERE hide_blocked AND kind = 'word'
