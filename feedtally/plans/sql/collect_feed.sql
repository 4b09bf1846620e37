-- Publishing and reading back changes nothing.
SELECT * FROM {flatten_envelopes}
