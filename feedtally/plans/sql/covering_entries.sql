-- The entries that cover the `kind` and `term` of the enclosing query's row `used`.
SELECT 1
FROM blocklist AS entry
WHERE entry.term <> ''
  AND entry.term_scope = if(used.kind = 'domain', 'dominio', 'termo')
  AND (used.term = entry.term OR ends_with(used.term, '.' || entry.term))
