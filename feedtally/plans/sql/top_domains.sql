SELECT place, term AS domain, cnt FROM {term_panels} WHERE hide_blocked AND kind = 'domain'
