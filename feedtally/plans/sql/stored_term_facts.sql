-- The term facts that the stream stores: of words, only the top 50 of closed windows.
SELECT * FROM {term_facts}
WHERE kind <> 'word'
   OR window_end + INTERVAL 60 SECONDS
      <= (SELECT max(event_ts) FROM {event_terms} WHERE kind = 'word')
QUALIFY kind <> 'word'
     OR row_number() OVER (PARTITION BY kind, window_start, lang ORDER BY cnt DESC, term) <= 50
