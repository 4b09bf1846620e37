-- The countable terms of the stored posts.
WITH texts AS {posts}
SELECT * FROM {terms_of_texts} WHERE NOT is_stopword
