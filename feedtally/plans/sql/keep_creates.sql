SELECT * FROM {parse_envelopes} WHERE kind = 'commit' AND operation = 'create'
