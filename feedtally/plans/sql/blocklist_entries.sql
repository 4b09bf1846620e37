-- The blocklist without repeats and incomplete rows.
SELECT DISTINCT term, term_scope FROM blocklist WHERE term <> '' AND term_scope <> ''
