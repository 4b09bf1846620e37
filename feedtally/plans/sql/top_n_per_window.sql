SELECT * FROM {word_facts}
QUALIFY row_number() OVER (PARTITION BY window_start, lang ORDER BY cnt DESC, word) <= 50
