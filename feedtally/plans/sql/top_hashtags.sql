SELECT place, term AS hashtag, cnt FROM {term_panels} WHERE hide_blocked AND kind = 'hashtag'
