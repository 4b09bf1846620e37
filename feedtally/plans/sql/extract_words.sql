WITH texts AS {posts}
SELECT event_id, term AS word, count(*) AS cnt FROM {terms_of_texts} WHERE kind = 'word' GROUP BY ALL
