SELECT window_start, window_end, lang, term AS hashtag, cnt FROM {term_facts} WHERE kind = 'hashtag'
