SELECT * FROM {term_facts} AS used WHERE kind <> 'domain' AND NOT EXISTS {covering_entries}
