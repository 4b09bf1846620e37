-- The countable terms of the message log's posts.
WITH texts AS (SELECT * FROM {events} WHERE event_type = 'post')
SELECT * FROM {terms_of_texts} WHERE NOT is_stopword
