WITH hits AS (
    SELECT entry.*, event_id, author
    FROM {blocklist_entries} AS entry
    JOIN {post_terms} AS used
      ON entry.term_scope = if(kind = 'domain', 'dominio', 'termo')
     AND (used.term = entry.term OR ends_with(used.term, '.' || entry.term))
)
SELECT term, term_scope, count(event_id) AS occurrences, count(DISTINCT event_id) AS posts,
       count(DISTINCT author) AS authors
FROM {blocklist_entries} LEFT JOIN hits USING (term, term_scope)
GROUP BY ALL
